WITH damped AS (
    SELECT asin, count(overall) AS n_rated, avg(overall) AS avg_rating,
        (sum(overall) + 10 * (SELECT avg(overall) FROM reviews)) / (count(overall) + 10)
            AS damped_rating,
        price
    FROM reviews JOIN lowest_prices USING (asin) WHERE overall IS NOT NULL GROUP BY asin, price
)
SELECT row_number() OVER (ORDER BY round(damped_rating, 9) DESC, asin)::INT AS rank, *
FROM damped QUALIFY rank <= 10
