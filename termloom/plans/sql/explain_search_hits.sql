SELECT query_id, rank, file_name, term, coalesce(tf, 0) AS tf, coalesce(news_idf.df, 0) AS df,
    coalesce(query_weight * unit_weight, 0) AS contribution
FROM saved_hits
JOIN query_words USING (query_id)
LEFT JOIN news_idf USING (term)
LEFT JOIN news_weights USING (file_name, term)
