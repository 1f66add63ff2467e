-- The relations that the statements share. DuckDB evaluates only those that a statement uses.
WITH
standing_query(term) AS (VALUES ('dorvane'), ('pelmith'), ('sagrel')),

-- Each file's newest version, unless that is a removal.
current_files AS (
    SELECT * FROM (
        SELECT file_name, text, modified_at AS changed_at, NULL::BIGINT AS change_id FROM news_files
        UNION ALL
        SELECT file_name, text, changed_at, change_id FROM news_changes
    )
    QUALIFY text IS NOT NULL AND row_number() OVER (
        PARTITION BY file_name ORDER BY changed_at DESC, change_id DESC NULLS LAST) = 1
),

-- Every text that is split into lines or tokenized, told apart by its source.
split_files AS NOT MATERIALIZED (
    SELECT source, file_name, CASE WHEN text = '' THEN [] ELSE regexp_split_to_array(
        regexp_replace(text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') END AS lines
    FROM (
        SELECT 'news' AS source, file_name, text FROM news_files
        UNION ALL SELECT 'current', file_name, text FROM current_files
    )
),
news_lines AS (
    SELECT file_name, (generate_subscripts(lines, 1) - 1)::INT AS line_no, unnest(lines) AS line,
        len(lines) AS n_lines
    FROM split_files WHERE source = 'news'
),
texts AS NOT MATERIALIZED (
    SELECT 'news' AS source, file_name AS name, NULL::BIGINT AS number, text FROM news_files
    UNION ALL SELECT 'current', file_name, NULL, text FROM current_files
    UNION ALL SELECT 'line', file_name, line_no, line FROM news_lines
    UNION ALL SELECT DISTINCT 'change', file_name, change_id, text FROM news_changes
    UNION ALL SELECT 'review', asin, review_id, review_text FROM reviews
    UNION ALL SELECT 'query', NULL, query_id, regexp_extract(text, '^[^\r\n]*') FROM query_files
),
tokens AS NOT MATERIALIZED (
    SELECT * FROM (
        SELECT source, name, number, generate_subscripts(found, 1) AS place, unnest(found) AS term
        FROM (
            SELECT source, name, number, regexp_extract_all(replace(lower(text), '''', ''),
                '[\p{L}\p{N}_]+(?:[-./][\p{L}\p{N}_]+|[,:][0-9][\p{L}\p{N}_]*)*') AS found
            FROM texts
        )
    )
    WHERE length(term) > 1
),
terms AS NOT MATERIALIZED (SELECT * FROM tokens ANTI JOIN stopwords ON term = word),
postings AS NOT MATERIALIZED (
    SELECT source, name, number, term, count(*) AS tf FROM terms GROUP BY ALL
),

-- The news corpus, weighted.
news_idf AS (
    SELECT term, count(*) AS df, (SELECT count(*) FROM news_files) AS n_docs,
        log10((SELECT count(*) FROM news_files) / count(*)) AS idf
    FROM postings WHERE source = 'news' GROUP BY term
),
news_weights AS (
    SELECT *, coalesce(weight / nullif(sqrt(squares), 0), 0) AS unit_weight
    FROM (
        SELECT name AS file_name, term, tf, df, idf, (1 + log10(tf)) * idf AS weight,
            sum(weight * weight) OVER (PARTITION BY name) AS squares
        FROM postings JOIN news_idf USING (term) WHERE source = 'news'
    )
),
change_weights AS (
    SELECT number AS change_id, name AS file_name, term, tf, (1 + log10(tf)) * idf AS weight,
        coalesce(weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY number)), 0), 0)
            AS unit_weight
    FROM postings JOIN news_idf USING (term) WHERE source = 'change'
),
line_weights AS (
    SELECT *, coalesce(weight / nullif(sqrt(
        sum(weight * weight) OVER (PARTITION BY file_name, line_no)), 0), 0) AS unit_weight
    FROM (
        SELECT file_name, line_no, term, tf, count(*) OVER (PARTITION BY file_name, term) AS lf,
            log10(n_lines / lf) AS line_idf, (1 + log10(tf)) * line_idf AS weight
        FROM postings JOIN news_lines ON name = file_name AND number = line_no
        WHERE source = 'line'
    )
),
news_links AS MATERIALIZED (
    SELECT a.file_name AS file_a, b.file_name AS file_b,
        sum(a.unit_weight * b.unit_weight) AS cosine
    FROM news_weights a JOIN news_weights b ON a.term = b.term AND a.file_name <> b.file_name
    GROUP BY ALL HAVING round(cosine, 9) >= 0.8
),
stories AS (
    WITH RECURSIVE reached(file_name, other) AS (
        SELECT file_name, file_name FROM news_files
        UNION
        SELECT file_name, file_b FROM reached JOIN news_links ON other = file_a
    )
    SELECT file_name, min(other) AS story, count(*) AS n_files FROM reached GROUP BY file_name
),

-- The standing query against files and lines.
standing_scores AS (
    SELECT file_name, coalesce(sum(unit_weight), 0) / sqrt(3) AS score
    FROM news_files LEFT JOIN (news_weights JOIN standing_query USING (term)) USING (file_name)
    GROUP BY ALL
),
standing_hits AS (
    SELECT row_number() OVER (ORDER BY round(score, 9) DESC, file_name)::INT AS rank, *
    FROM standing_scores QUALIFY rank <= 10
),
standing_lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY file_name ORDER BY round(line_score, 9) DESC, line_no) = 1 AS is_best
    FROM (
        SELECT file_name, line_no, line, coalesce(sum(unit_weight), 0) / sqrt(3) AS line_score
        FROM news_lines
        LEFT JOIN (line_weights JOIN standing_query USING (term)) USING (file_name, line_no)
        GROUP BY ALL
    )
),

-- Cleaned bodies.
cleaned_files AS NOT MATERIALIZED (
    SELECT source, file_name, list_filter(
        regexp_extract_all(regexp_replace(body, '[^\p{L}\p{N}_\s\x0B\p{Z}|]', '', 'g'),
            '[^\s\x0B\p{Z}]+'),
        lambda w: NOT list_contains(stripped, w)) AS words
    FROM (
        SELECT source, file_name,
            substr(lower(coalesce(array_to_string(lines[2:-2], chr(10) || ' '), '')), 10) AS body,
            (SELECT coalesce(list(regexp_replace(word, '[^\p{L}\p{N}_\s\x0B]', '', 'g')), [])
                FROM stopwords) AS stripped
        FROM split_files
    )
),

-- The tokenized corpus, weighted.
doc_postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(d.tokens) AS term FROM token_docs d)
    WHERE term IS NOT NULL GROUP BY ALL
),
doc_idf AS (
    SELECT term, count(*) AS df, log10((SELECT count(*) FROM token_docs) / count(*)) AS idf,
        row_number() OVER (ORDER BY term) - 1 AS term_idx, sum(tf)::BIGINT AS n_occurrences
    FROM doc_postings GROUP BY term
),
doc_weights AS (
    SELECT doc_id, term, term_idx, idf, (1 + log10(tf)) * idf AS weight,
        coalesce(weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)), 0), 0)
            AS unit_weight
    FROM doc_postings JOIN doc_idf USING (term)
),

-- The saved queries and their hits.
query_words AS (
    SELECT query_id, term, count(*) AS qtf,
        count(*) / sqrt(sum(count(*)) OVER (PARTITION BY query_id)) AS query_weight
    FROM (
        SELECT query_id,
            unnest(regexp_extract_all(regexp_extract(text, '^[^\r\n]*'), '[^\s\x0B\p{Z}]+')) AS term
        FROM query_files
    )
    GROUP BY query_id, term
),
one_hot_words AS (
    SELECT query_id, term, 1 / sqrt(count(*) OVER (PARTITION BY query_id)) AS query_weight
    FROM query_words JOIN doc_idf USING (term)
),
saved_hits AS (
    SELECT query_id, row_number() OVER (PARTITION BY query_id
        ORDER BY round(coalesce(dot, 0), 9) DESC, file_name)::INT AS rank,
        file_name, coalesce(dot, 0) AS score
    FROM (SELECT query_id, file_name FROM query_files, news_files)
    LEFT JOIN (
        SELECT query_id, file_name, sum(query_weight * unit_weight) AS dot
        FROM query_words JOIN news_weights USING (term) GROUP BY ALL
    ) USING (query_id, file_name)
    QUALIFY rank <= 10
),
one_hot_hits AS (
    SELECT query_id, row_number() OVER (PARTITION BY query_id
        ORDER BY round(coalesce(dot, 0), 9) DESC, doc_id)::INT AS rank,
        doc_id, coalesce(dot, 0) AS score
    FROM (SELECT query_id, doc_id FROM query_files, token_docs)
    LEFT JOIN (
        SELECT query_id, doc_id, sum(query_weight * unit_weight) AS dot
        FROM one_hot_words JOIN doc_weights USING (term) GROUP BY ALL
    ) USING (query_id, doc_id)
    QUALIFY rank <= 10
),

-- Reviews, catalogue and dumps.
product_stats AS (
    SELECT asin, count(*) AS n_reviews, count(overall) AS n_rated, avg(overall) AS avg_rating
    FROM reviews GROUP BY asin
),
lowest_prices AS (
    SELECT asin, min(price) AS price FROM products
    WHERE asin IS NOT NULL AND price IS NOT NULL GROUP BY asin
),
dump_lines AS (
    SELECT feed, line_id, object, object ->> '$.asin' AS asin,
        try_cast(object ->> field AS DOUBLE) AS number,
        CASE
            WHEN regexp_full_match(line, '[\s\x0B\p{Z}]*') THEN 'blank'
            WHEN object IS NULL THEN 'malformed'
            WHEN (object ->> '$.asin') IS NULL THEN 'no_asin'
            WHEN json_type(object, field) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN misfit
            ELSE 'ok'
        END AS status
    FROM (
        SELECT *,
            CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
        FROM (
            SELECT 'reviews' AS feed, '$.overall' AS field, 'bad_rating' AS misfit, *
            FROM review_lines
            UNION ALL SELECT 'products', '$.price', 'bad_price', * FROM product_lines
        )
    )
)
