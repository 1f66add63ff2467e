SELECT doc_id, term, term_idx, idf, unit_weight AS weight FROM doc_weights
