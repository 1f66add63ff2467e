SELECT doc_id, list_sort(list_distinct(coalesce(d.tokens, []))) AS terms, len(terms) AS n_terms
FROM token_docs d
