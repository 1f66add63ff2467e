SELECT query_id, rank, doc_id, score FROM one_hot_hits
