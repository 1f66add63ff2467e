WITH banded AS (
    SELECT *, (10 * (rank() OVER (ORDER BY price) - 1) // count(*) OVER () + 1)::INT AS band
    FROM lowest_prices
)
SELECT band, count(DISTINCT asin) AS n_products, min(price) AS min_price, max(price) AS max_price,
    count(review_id) AS n_reviews, avg(overall) AS avg_rating
FROM banded LEFT JOIN reviews USING (asin) GROUP BY band
