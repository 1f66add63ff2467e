WITH listed AS (SELECT asin, unnest(flatten(categories)) AS category FROM products),
offers AS (
    SELECT category, asin, n_reviews, avg_rating, price, round(avg_rating, 9) AS rating
    FROM (SELECT DISTINCT * FROM listed WHERE category IS NOT NULL)
    JOIN product_stats USING (asin) JOIN lowest_prices USING (asin)
    WHERE avg_rating IS NOT NULL
)
SELECT category, asin, n_reviews, avg_rating, price
FROM offers own
WHERE NOT EXISTS (
    FROM offers other
    WHERE other.category = own.category
        AND other.price <= own.price AND other.n_reviews >= own.n_reviews
        AND other.rating >= own.rating
        AND (other.price < own.price OR other.n_reviews > own.n_reviews OR other.rating > own.rating)
)
