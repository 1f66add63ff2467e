SELECT asin, n_reviews, n_rated, avg_rating FROM product_stats
