WITH ranked AS (
    SELECT date_trunc('month', reviewed_at)::DATE AS month, asin, count(*) AS n_reviews,
        avg(overall) AS avg_rating, price,
        row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, asin) AS place
    FROM reviews JOIN lowest_prices USING (asin)
    WHERE reviewed_at IS NOT NULL GROUP BY month, asin, price
)
SELECT now.month, now.place::INT AS rank, now.asin, now.n_reviews, now.avg_rating, now.price,
    earlier.place AS previous_rank
FROM ranked now
LEFT JOIN ranked earlier ON earlier.asin = now.asin AND earlier.month + INTERVAL 1 MONTH = now.month
WHERE now.place <= 10
