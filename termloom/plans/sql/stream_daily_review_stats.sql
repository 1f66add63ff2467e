SELECT reviewed_at::DATE AS day, asin, count(*) AS n_reviews, avg(overall) AS avg_rating
FROM (SELECT DISTINCT review_id, asin, overall, reviewed_at, loaded_at FROM reviews)
WHERE asin IS NOT NULL AND loaded_at <= reviewed_at + INTERVAL 168 HOURS
GROUP BY ALL
