WITH line_scores AS (
    SELECT query_id, file_name, line_no, sum(query_weight * unit_weight) AS dot
    FROM query_words JOIN line_weights USING (term) GROUP BY ALL
)
SELECT query_id, rank, file_name, score AS doc_score, line_no, line, coalesce(dot, 0) AS line_score
FROM saved_hits
LEFT JOIN news_lines USING (file_name)
LEFT JOIN line_scores USING (query_id, file_name, line_no)
QUALIFY row_number() OVER (
    PARTITION BY query_id, rank ORDER BY round(line_score, 9) DESC, line_no) = 1
