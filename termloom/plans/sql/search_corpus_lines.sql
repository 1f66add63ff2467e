WITH weights AS (
    SELECT name AS file_name, number AS line_no, term, (1 + log10(tf))
        * log10((SELECT count(*) FROM news_lines) / count(*) OVER (PARTITION BY term)) AS weight
    FROM postings WHERE source = 'line'
),
scores AS (
    SELECT file_name, line_no, line,
        coalesce(sum(weight) FILTER (term IN (SELECT term FROM standing_query))
            / nullif(sqrt(3 * sum(weight * weight)), 0), 0) AS score
    FROM news_lines LEFT JOIN weights USING (file_name, line_no) GROUP BY file_name, line_no, line
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, file_name, line_no)::INT AS rank, *
FROM scores QUALIFY rank <= 10
