WITH cleaned_weights AS (
    SELECT file_name, term, (1 + log10(count(*)))
        * log10((SELECT count(*) FROM news_files) / count(*) OVER (PARTITION BY term)) AS weight
    FROM (SELECT file_name, unnest(words) AS term FROM cleaned_files WHERE source = 'news')
    GROUP BY file_name, term
),
weights AS (
    SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY is_raw, file_name)) AS norm
    FROM (
        SELECT true AS is_raw, file_name, term, weight FROM news_weights
        UNION ALL SELECT false, * FROM cleaned_weights
    )
),
hits AS (
    SELECT query_id, is_raw, file_name, round(sum(weight * if(is_raw, qtf, 1)) / norm, 9) AS score
    FROM weights JOIN query_words USING (term) WHERE norm > 0
    GROUP BY query_id, is_raw, file_name, norm HAVING score > 0
),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY query_id, file_name) = 2 AS is_shared,
        row_number() OVER (PARTITION BY query_id, is_raw ORDER BY score DESC, file_name) AS place
    FROM hits
),
shared AS (
    SELECT query_id, max(place) AS worse_place, max(mean_rank) FILTER (is_raw) AS raw_rank,
        max(mean_rank) FILTER (NOT is_raw) AS cleaned_rank
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
        FROM placed WHERE is_shared WINDOW by_score AS (PARTITION BY query_id, is_raw ORDER BY score)
    )
    GROUP BY query_id, file_name
)
SELECT query_id, coalesce(n_raw, 0) AS n_raw, coalesce(n_cleaned, 0) AS n_cleaned,
    coalesce(n_both, 0) AS n_both, coalesce(top_overlap, 0) AS top_overlap,
    if(isfinite(spearman), spearman, NULL) AS spearman
FROM query_files
LEFT JOIN (
    SELECT query_id, count(*) FILTER (is_raw) AS n_raw, count(*) FILTER (NOT is_raw) AS n_cleaned
    FROM hits GROUP BY query_id
) USING (query_id)
LEFT JOIN (
    SELECT query_id, count(*) AS n_both, count(*) FILTER (worse_place <= 10) AS top_overlap,
        corr(raw_rank, cleaned_rank) AS spearman
    FROM shared GROUP BY query_id
) USING (query_id)
