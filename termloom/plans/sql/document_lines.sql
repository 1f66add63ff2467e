SELECT file_name, line_no, line, n_lines FROM news_lines
