WITH hits AS (SELECT term, count(*) AS n FROM tokens WHERE source = 'news' GROUP BY term),
entries AS (
    SELECT word, regexp_replace(word, '[^\p{L}\p{N}_\s\x0B]', '', 'g') AS stripped,
        count(*) AS n_listed
    FROM stopwords GROUP BY word
)
SELECT entries.*, coalesce(listed.n, 0) AS listed_hits, coalesce(bare.n, 0) AS stripped_hits
FROM entries
LEFT JOIN hits listed ON listed.term = word
LEFT JOIN hits bare ON bare.term = stripped
