SELECT term, count(*) AS df, log10((SELECT count(*) FROM current_files) / count(*)) AS idf
FROM postings WHERE source = 'current' GROUP BY term
