SELECT file_name, coalesce(array_to_string(words, ' '), '') AS cleaned, len(words) AS n_tokens
FROM cleaned_files WHERE source = 'news'
