SELECT file_name, term, tf, weight, coalesce(weight / nullif(squares, 0), 0) AS sumsq_weight,
    unit_weight
FROM news_weights
