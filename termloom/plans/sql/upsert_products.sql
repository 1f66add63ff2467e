WITH stored AS (
    SELECT asin, min(price) AS old_price FROM products WHERE asin IS NOT NULL GROUP BY asin
),
offered AS (
    SELECT asin, number FROM dump_lines WHERE feed = 'products' AND status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY asin)
)
SELECT asin, CASE WHEN offered.asin IS NULL THEN old_price ELSE number END AS price, old_price,
    CASE
        WHEN stored.asin IS NULL THEN 'inserted'
        WHEN offered.asin IS NULL THEN 'kept'
        WHEN number IS NOT DISTINCT FROM old_price THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM stored FULL JOIN offered USING (asin)
