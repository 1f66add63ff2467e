WITH prefixes AS (
    SELECT left(term, size) AS prefix, left(term, size - 1) AS stem, term, df
    FROM news_idf, unnest(range(1, length(term) + 1)) AS sizes(size)
)
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY df DESC, term)::INT AS rank, term, df
FROM prefixes
WHERE stem = '' OR stem IN (SELECT prefix FROM prefixes GROUP BY prefix HAVING count(*) > 1)
QUALIFY rank <= 10
