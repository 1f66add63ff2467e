WITH asked(term, qtf) AS (VALUES ('dorvane', 2), ('pelmith', 1), ('Sagrel', 1), ('qqzx', 1))
SELECT file_name, coalesce(sum(qtf * unit_weight), 0) / sqrt(5) AS keyword_score,
    coalesce(sum(unit_weight) / sqrt((SELECT count(*) FROM asked JOIN news_idf USING (term))), 0)
        AS one_hot_score
FROM news_files LEFT JOIN (news_weights JOIN asked USING (term)) USING (file_name)
GROUP BY file_name
