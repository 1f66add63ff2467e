SELECT file_name, coalesce(found, []) AS tokens, coalesce(len(found), 0) AS n_tokens
FROM news_files LEFT JOIN (
    SELECT name AS file_name, list(term ORDER BY place) AS found
    FROM terms WHERE source = 'news' GROUP BY name
) USING (file_name)
