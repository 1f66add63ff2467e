SELECT file_name, line_no, term, tf, lf, line_idf, weight FROM line_weights
