WITH first_hits AS (
    SELECT query_id, doc_id, count(*) OVER (PARTITION BY query_id) AS n_hits
    FROM one_hot_hits WHERE round(score, 9) > 0
),
moved AS (
    SELECT query_id, term, sum(query_weight) AS pulled
    FROM (
        SELECT query_id, term, query_weight FROM one_hot_words
        UNION ALL
        SELECT query_id, term, 0.75 * unit_weight / n_hits
        FROM first_hits JOIN doc_weights USING (doc_id)
    )
    GROUP BY query_id, term
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY round(pulled, 9) DESC, term) <= 20
),
scores AS (
    SELECT query_id, doc_id, sum(pulled * unit_weight / norm) AS score
    FROM (SELECT *, sqrt(sum(pulled * pulled) OVER (PARTITION BY query_id)) AS norm FROM moved)
    JOIN doc_weights USING (term) GROUP BY ALL
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE round(score, 9) > 0 QUALIFY rank <= 10
