WITH weights AS (
    SELECT name AS asin, term, count(*) AS tf, (1 + log10(count(*))) * log10(
        (SELECT count(DISTINCT asin) FROM reviews) / count(*) OVER (PARTITION BY term)) AS weight
    FROM terms WHERE source = 'review' AND name IS NOT NULL GROUP BY name, term
),
scores AS (
    SELECT asin, sum(weight) FILTER (term IN ('tunbrek', 'vashnol', 'mirkem'))
        / nullif(sqrt(3 * sum(weight * weight)), 0) AS cosine
    FROM weights GROUP BY asin
)
SELECT row_number() OVER (ORDER BY round(coalesce(cosine, 0), 9) DESC, asin)::INT AS rank,
    asin, coalesce(cosine, 0) AS score, n_reviews, avg_rating, price
FROM product_stats JOIN lowest_prices USING (asin) LEFT JOIN scores USING (asin)
QUALIFY rank <= 10
