WITH directed AS (
    SELECT person_id AS director_id, movie_id, revenue
    FROM film_crews LEFT JOIN current_movies USING (movie_id)
    WHERE directs
), partners AS (
    SELECT director_id, person_id AS actor_id, list(movie_id) AS together
    FROM directed JOIN film_actors USING (movie_id)
    WHERE director_id <> person_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT director_id, actor_id, len(together) AS shared_films, count(*) AS director_films,
       avg(revenue) FILTER (list_contains(together, movie_id)) AS mean_revenue_together,
       avg(revenue) FILTER (NOT list_contains(together, movie_id)) AS mean_revenue_apart
FROM partners JOIN directed USING (director_id)
GROUP BY director_id, actor_id, together
