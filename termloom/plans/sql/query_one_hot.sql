SELECT query_id, term, qtf, coalesce(df, 0) AS df, (doc_idf.df IS NOT NULL)::INT AS one_hot
FROM query_words LEFT JOIN doc_idf USING (term)
