SELECT row_number() OVER (ORDER BY n_reviews DESC, asin, price)::INT AS rank,
    asin, n_reviews, avg_rating, price
FROM product_stats JOIN products USING (asin) WHERE price IS NOT NULL QUALIFY rank <= 10
