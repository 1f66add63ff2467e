WITH stats AS (
    SELECT asin, count(*) AS n_reviews, avg(number) AS avg_rating
    FROM dump_lines WHERE feed = 'reviews' AND status = 'ok' GROUP BY asin
)
SELECT row_number() OVER (ORDER BY n_reviews DESC, asin, number)::INT AS rank,
    asin, n_reviews, avg_rating, number AS price
FROM stats JOIN dump_lines USING (asin)
WHERE feed = 'products' AND status = 'ok' AND number IS NOT NULL
QUALIFY rank <= 10
