SELECT query_id, rank, file_name, score FROM saved_hits
