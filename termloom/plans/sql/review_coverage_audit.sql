WITH listings AS (
    SELECT asin, count(*) AS n_listings, count(price) AS n_priced FROM products GROUP BY asin
),
counts AS (
    SELECT coalesce(r.asin, l.asin) AS asin, coalesce(n_reviews, 0) AS n_reviews,
        coalesce(n_listings, 0) AS n_listings, coalesce(n_priced, 0) AS n_priced
    FROM product_stats r FULL JOIN listings l ON r.asin IS NOT DISTINCT FROM l.asin
)
SELECT *,
    CASE
        WHEN asin IS NULL THEN 'no_asin'
        WHEN n_reviews = 0 THEN 'unreviewed'
        WHEN n_listings = 0 THEN 'unlisted'
        WHEN n_priced = 0 THEN 'unpriced'
        WHEN n_priced > 1 THEN 'multiplied'
        ELSE 'ok'
    END AS status
FROM counts
