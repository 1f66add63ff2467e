SELECT query_id, doc_id, score FROM one_hot_hits WHERE rank = 1
