WITH fields AS (
    SELECT feed, object, n_objects, unnest(list_distinct(json_keys(object))) AS field
    FROM (
        SELECT feed, object, count(*) OVER (PARTITION BY feed) AS n_objects
        FROM dump_lines WHERE object IS NOT NULL
    )
)
SELECT feed, field,
    CASE json_type(object, '/' || replace(replace(field, '~', '~0'), '/', '~1'))
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(*) AS n_lines, count(*) / any_value(n_objects) AS share
FROM fields GROUP BY 1, 2, 3
