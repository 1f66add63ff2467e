SELECT file_name, line_no, line_score FROM standing_lines
