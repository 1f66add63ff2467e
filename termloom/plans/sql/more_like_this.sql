WITH products AS (
    SELECT a.file_name AS hit_name, b.file_name, sum(a.unit_weight * b.unit_weight) AS dot
    FROM news_weights a JOIN news_weights b USING (term)
    WHERE a.file_name IN (SELECT file_name FROM standing_hits) GROUP BY ALL
),
others AS (
    SELECT h.file_name AS hit_name, n.file_name
    FROM standing_hits h JOIN news_files n ON h.file_name <> n.file_name
)
SELECT hit_name, row_number() OVER (
    PARTITION BY hit_name ORDER BY round(coalesce(dot, 0), 9) DESC, file_name)::INT AS rank,
    file_name, coalesce(dot, 0) AS cosine
FROM others LEFT JOIN products USING (hit_name, file_name) QUALIFY rank <= 5
