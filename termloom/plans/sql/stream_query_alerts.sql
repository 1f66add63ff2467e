SELECT change_id, query_id, file_name, sum(query_weight * unit_weight) AS score
FROM change_weights JOIN query_words USING (term)
GROUP BY ALL HAVING round(score, 9) >= 0.1
