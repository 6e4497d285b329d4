WITH conversions AS (
    SELECT movie_id, delivery_date,
           unnest(['budget', 'popularity', 'release_date', 'revenue', 'runtime', 'vote_average', 'vote_count'])
               AS column_name,
           unnest([raw.budget, raw.popularity, raw.release_date, raw.revenue, raw.runtime, raw.vote_average,
                   raw.vote_count]) AS raw_value,
           unnest([budget IS NULL, popularity IS NULL, release_date IS NULL, revenue IS NULL, runtime IS NULL,
                   vote_average IS NULL, vote_count IS NULL]) AS lost
    FROM converted_movies
)
SELECT column_name, raw_value, count(*) AS row_count, count(DISTINCT movie_id) AS film_count,
       min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
FROM conversions
WHERE lost AND raw_value IS NOT NULL
GROUP BY column_name, raw_value
