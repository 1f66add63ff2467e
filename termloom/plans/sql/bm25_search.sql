WITH sized AS (
    SELECT file_name, term, tf, df, (SELECT count(*) FROM news_files) AS n_docs,
        sum(tf) OVER (PARTITION BY file_name) AS length, sum(tf) OVER () AS total_length
    FROM news_weights
),
scores AS (
    SELECT query_id, file_name, sum(ln(1 + (n_docs - df + 0.5) / (df + 0.5)) * 2.2 * tf
        / (tf + 1.2 * (0.25 + 0.75 * length / (total_length / n_docs)))) AS score
    FROM sized JOIN query_words USING (term) GROUP BY ALL
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, file_name)::INT AS rank,
    file_name, score
FROM scores QUALIFY rank <= 10
