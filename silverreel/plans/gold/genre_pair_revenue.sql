WITH earning AS (
    SELECT movie_id, revenue, list(genre) AS names
    FROM film_genres JOIN current_movies USING (movie_id)
    WHERE revenue IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT DISTINCT a.genre AS genre_a, b.genre AS genre_b
    FROM film_genres a JOIN film_genres b USING (movie_id)
    WHERE a.genre < b.genre
)
SELECT genre_a, genre_b, count(*) FILTER (has_a AND has_b) AS films,
       avg(revenue) FILTER (has_a AND has_b) AS mean_revenue,
       avg(revenue) FILTER (has_a AND NOT has_b) AS mean_only_a,
       avg(revenue) FILTER (has_b AND NOT has_a) AS mean_only_b
FROM (SELECT *, list_contains(names, genre_a) AS has_a, list_contains(names, genre_b) AS has_b FROM pairs, earning)
GROUP BY genre_a, genre_b
HAVING films > 0
