SELECT name AS file_name, term, tf, (1 + log10(tf))
    * log10((SELECT count(*) FROM current_files) / count(*) OVER (PARTITION BY term)) AS weight
FROM postings WHERE source = 'current'
