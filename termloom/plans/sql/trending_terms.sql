WITH dated AS (
    SELECT file_name, date_trunc('month', modified_at)::DATE AS month,
        count(*) OVER (PARTITION BY month) AS month_docs
    FROM news_files
),
scored AS (
    SELECT month, term, count(*) AS month_df,
        count(*) * log10(count(*) * n_docs / (month_docs * df)) AS score
    FROM postings JOIN news_idf USING (term) JOIN dated ON name = file_name
    WHERE source = 'news' GROUP BY month, term, n_docs, month_docs, df
)
SELECT month,
    row_number() OVER (PARTITION BY month ORDER BY round(score, 9) DESC, term)::INT AS rank,
    term, month_df, score
FROM scored QUALIFY rank <= 10
