SELECT doc_id, count(term) AS n_terms, coalesce(sum(weight * weight), 0) AS sum_squares,
    sqrt(sum_squares) AS norm
FROM token_docs LEFT JOIN doc_weights USING (doc_id) GROUP BY doc_id
