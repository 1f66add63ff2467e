SELECT term, term_idx, n_occurrences FROM doc_idf
