SELECT file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY round(weight, 9) DESC, term)::INT AS rank,
    term, weight
FROM news_weights QUALIFY rank <= 10
