SELECT file_name, coalesce(entries, []) AS bag, coalesce(len(entries), 0) AS n_terms,
    coalesce(total, 0)::BIGINT AS n_tokens
FROM news_files LEFT JOIN (
    SELECT name AS file_name, list({'term': term, 'tf': tf} ORDER BY term) AS entries,
        sum(tf) AS total
    FROM postings WHERE source = 'news' GROUP BY name
) USING (file_name)
