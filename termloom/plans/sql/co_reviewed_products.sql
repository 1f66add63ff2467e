WITH history AS (SELECT DISTINCT reviewer_id, asin FROM reviews),
pairs AS (
    SELECT a.asin, b.asin AS other_asin, count(*) AS n_shared
    FROM history a JOIN history b ON a.reviewer_id = b.reviewer_id AND a.asin <> b.asin
    GROUP BY ALL HAVING n_shared >= 2
)
SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY n_shared DESC, other_asin)::INT AS rank,
    other_asin, n_shared
FROM pairs QUALIFY rank <= 5
