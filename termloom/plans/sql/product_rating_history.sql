SELECT asin, date_trunc('month', reviewed_at)::DATE AS month, count(*) AS n_reviews,
    avg(overall) AS avg_rating, (sum(count(*)) OVER so_far)::BIGINT AS total_reviews,
    sum(sum(overall)) OVER so_far / sum(count(overall)) OVER so_far AS running_rating
FROM reviews WHERE asin IS NOT NULL AND reviewed_at IS NOT NULL
GROUP BY asin, month
WINDOW so_far AS (PARTITION BY asin ORDER BY month)
