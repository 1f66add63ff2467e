SELECT rank, file_name, score AS doc_score, line_no, line, coalesce(line_score, 0) AS line_score
FROM standing_hits LEFT JOIN (SELECT * FROM standing_lines WHERE is_best) USING (file_name)
