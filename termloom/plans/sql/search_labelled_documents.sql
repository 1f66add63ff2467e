WITH corpus AS (
    SELECT file_name, words FROM cleaned_files
    WHERE source = 'news' AND file_name IN (SELECT file_name FROM news_labels)
),
weights AS (
    SELECT file_name, term, (1 + log10(count(*)))
        * log10((SELECT count(*) FROM corpus) / count(*) OVER (PARTITION BY term)) AS weight
    FROM (SELECT file_name, unnest(words) AS term FROM corpus) GROUP BY file_name, term
),
known AS (SELECT term FROM standing_query SEMI JOIN weights USING (term)),
scores AS (
    SELECT file_name, coalesce(sum(weight) FILTER (term IN (SELECT term FROM known))
        / nullif(sqrt((SELECT count(*) FROM known) * sum(weight * weight)), 0), 0) AS score
    FROM corpus LEFT JOIN weights USING (file_name) GROUP BY file_name
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, file_name)::INT AS rank, file_name, score
FROM scores
QUALIFY rank <= 10
