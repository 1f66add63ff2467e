WITH dimensions AS (SELECT term, df FROM doc_idf ORDER BY df DESC, term LIMIT 128),
cells AS (
    SELECT doc_id, term, df,
        coalesce(weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)), 0), 0)
            AS value
    FROM (SELECT doc_id, term, df FROM token_docs, dimensions)
    LEFT JOIN doc_weights USING (doc_id, term)
)
SELECT doc_id, coalesce(list(value ORDER BY df DESC, term) FILTER (value IS NOT NULL), []) AS vector
FROM token_docs LEFT JOIN cells USING (doc_id) GROUP BY doc_id
