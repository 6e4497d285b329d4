WITH films AS (
    SELECT table_name, movie_id, bool_and(imputed AND bare) AS empty FROM silver_rows GROUP BY ALL
)
SELECT table_name,
       CASE WHEN table_name IN ('cast', 'crew')
            THEN (SELECT count(*) FROM (SELECT DISTINCT movie_id FROM bronze_credits))
            ELSE (SELECT count(*) FROM (SELECT DISTINCT id FROM bronze_movies)) END AS films_in,
       count(*) AS films_out, 0::BIGINT AS films_lost, 0::BIGINT AS films_added,
       count(*) FILTER (empty) AS films_empty
FROM films
GROUP BY table_name
