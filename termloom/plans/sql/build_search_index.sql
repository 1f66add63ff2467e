SELECT term, df, sum(tf)::BIGINT AS total_tf, idf, max(unit_weight) AS max_weight,
    sum(unit_weight) AS sum_weight
FROM news_weights GROUP BY term, df, idf
