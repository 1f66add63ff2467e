SELECT term, count(*) AS n_reviews, avg(overall) AS avg_rating, count(DISTINCT asin) AS n_products
FROM reviews JOIN postings ON source = 'review' AND number = review_id
WHERE overall IS NOT NULL GROUP BY term
