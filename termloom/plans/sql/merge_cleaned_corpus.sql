SELECT file_name, change_id, coalesce(array_to_string(words, ' '), '') AS cleaned
FROM cleaned_files JOIN current_files USING (file_name) WHERE source = 'current'
