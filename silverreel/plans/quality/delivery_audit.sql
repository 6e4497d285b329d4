WITH arrivals AS (
    SELECT *, min(delivery_date) OVER (PARTITION BY dataset, movie_id) AS first_day
    FROM (
        SELECT 'credits' AS dataset, movie_id, export_seq, delivery_date, landed_at, batch_file FROM bronze_credits
        UNION ALL
        SELECT 'movies', id, export_seq, delivery_date, landed_at, batch_file FROM bronze_movies
    )
), calendar AS (
    SELECT unnest(['credits', 'movies']) AS dataset, day::DATE AS delivery_date
    FROM (SELECT unnest(generate_series(min(delivery_date), max(delivery_date), INTERVAL 1 DAY)) AS day FROM arrivals)
)
SELECT dataset, delivery_date, count(DISTINCT batch_file) AS file_count, count(export_seq) AS row_count,
       count(export_seq) - count(DISTINCT export_seq) AS repeated_rows,
       count(*) FILTER (landed_at::DATE > delivery_date) AS late_rows,
       count(export_seq) - count(movie_id) AS rows_without_id,
       count(DISTINCT movie_id) AS film_count,
       count(DISTINCT movie_id) FILTER (first_day = delivery_date) AS new_films
FROM calendar LEFT JOIN arrivals USING (dataset, delivery_date)
GROUP BY dataset, delivery_date
