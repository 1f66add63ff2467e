SELECT asin, n_reviews, avg_rating, price
FROM product_stats JOIN products USING (asin) WHERE price IS NOT NULL
