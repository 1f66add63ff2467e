WITH phrases AS (
    SELECT number AS query_id, term, row_number() OVER (PARTITION BY number ORDER BY place) AS nth,
        count(*) OVER (PARTITION BY number) AS n_terms
    FROM terms WHERE source = 'query'
),
held AS (
    SELECT name AS file_name, term, row_number() OVER (PARTITION BY name ORDER BY place) AS nth
    FROM terms WHERE source = 'news'
),
matches AS (
    SELECT query_id, file_name, held.nth - phrases.nth AS start
    FROM phrases JOIN held USING (term) WHERE n_terms >= 2
    GROUP BY query_id, file_name, start, n_terms HAVING count(*) = n_terms
)
SELECT query_id, file_name, count(*) AS n_matches, min(start) AS first_pos FROM matches GROUP BY ALL
