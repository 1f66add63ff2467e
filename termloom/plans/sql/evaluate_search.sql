WITH grades AS (
    SELECT query_id, file_name, max(grade) AS grade
    FROM judgments SEMI JOIN news_files USING (file_name) WHERE grade IS NOT NULL GROUP BY ALL
),
ideal AS (
    SELECT query_id, sum(grade / log2(rank + 1)) AS gain
    FROM (
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS rank FROM grades
    )
    WHERE rank <= 10 GROUP BY query_id
)
SELECT query_id, count(grade) AS n_judged, count(*) FILTER (grade > 0) / 10 AS precision_at_10,
    coalesce(sum(grade / log2(rank + 1)) / nullif(gain, 0), 0) AS ndcg_at_10
FROM query_files
LEFT JOIN (saved_hits JOIN grades USING (query_id, file_name)) USING (query_id)
LEFT JOIN ideal USING (query_id)
GROUP BY query_id, gain
