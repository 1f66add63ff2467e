WITH events AS (
    SELECT * FROM (
        SELECT file_name, text, modified_at AS changed_at, NULL::BIGINT AS change_id FROM news_files
        UNION ALL
        SELECT file_name, text, changed_at, change_id FROM news_changes
    )
    QUALIFY row_number() OVER (
        PARTITION BY file_name, changed_at ORDER BY change_id DESC NULLS LAST) = 1
),
turns AS (
    SELECT * FROM events
    QUALIFY text IS DISTINCT FROM lag(text) OVER (PARTITION BY file_name ORDER BY changed_at)
)
SELECT file_name, count(text) OVER life::INT AS version, change_id, changed_at AS valid_from,
    lead(changed_at) OVER life AS valid_to, text
FROM turns
WINDOW life AS (PARTITION BY file_name ORDER BY changed_at)
QUALIFY text IS NOT NULL
