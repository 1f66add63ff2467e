SELECT file_name, line_no, line, line_score FROM standing_lines WHERE is_best
