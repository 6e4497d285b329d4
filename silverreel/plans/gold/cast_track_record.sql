WITH records AS (
    SELECT movie_id, avg(revenue) OVER (
        PARTITION BY person_id ORDER BY release_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS record
    FROM film_actors JOIN current_movies USING (movie_id)
    WHERE release_date IS NOT NULL
)
SELECT movie_id, count(*) AS cast_size, count(record) AS proven_actors, avg(record) AS mean_record,
       max(record) AS best_record
FROM records
GROUP BY movie_id
