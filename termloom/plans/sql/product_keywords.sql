WITH weights AS (
    SELECT name AS asin, term, count(*) AS tf, (1 + log10(count(*))) * log10(
        (SELECT count(DISTINCT asin) FROM reviews) / count(*) OVER (PARTITION BY term)) AS weight
    FROM terms WHERE source = 'review' AND name IS NOT NULL GROUP BY name, term
)
SELECT asin,
    row_number() OVER (PARTITION BY asin ORDER BY round(weight, 9) DESC, term)::INT AS rank,
    term, tf, weight
FROM weights QUALIFY rank <= 10
