WITH pairs AS (
    SELECT term AS first_term,
        lead(term) OVER (PARTITION BY name, number ORDER BY place) AS second_term
    FROM terms WHERE source = 'line'
    QUALIFY second_term IS NOT NULL
)
SELECT first_term, second_term, count(*) AS n_occurrences,
    log10(count(*) * sum(count(*)) OVER () / sum(count(*)) OVER (PARTITION BY first_term)
        / sum(count(*)) OVER (PARTITION BY second_term)) AS pmi
FROM pairs GROUP BY first_term, second_term
QUALIFY n_occurrences >= 5
