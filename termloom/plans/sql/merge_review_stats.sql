SELECT asin, count(*) AS n_reviews, avg(overall) AS avg_rating,
    count(DISTINCT year(loaded_at)) AS n_deliveries
FROM reviews WHERE asin IS NOT NULL GROUP BY asin
