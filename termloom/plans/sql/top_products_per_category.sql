WITH listed AS (SELECT asin, unnest(flatten(categories)) AS category FROM products)
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY n_reviews DESC, asin)::INT AS rank,
    asin, n_reviews, avg_rating, price
FROM (SELECT DISTINCT * FROM listed WHERE category IS NOT NULL)
JOIN product_stats USING (asin) JOIN lowest_prices USING (asin)
QUALIFY rank <= 10
