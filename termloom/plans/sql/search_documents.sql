SELECT rank, file_name, score FROM standing_hits
