SELECT file_name, len(lines) AS n_lines,
    CASE
        WHEN len(lines) < 3 THEN 'too_short'
        WHEN NOT starts_with(lines[1], 'excerpt     ') THEN 'no_excerpt'
        WHEN NOT starts_with(lines[2], 'text     ') THEN 'no_text'
        WHEN NOT starts_with(lines[-1], 'comment     ') THEN 'no_comment'
        ELSE 'ok'
    END AS status
FROM split_files WHERE source = 'news'
