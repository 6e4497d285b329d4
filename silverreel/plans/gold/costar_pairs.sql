SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS shared_films, sum(revenue) AS total_revenue,
       min(release_date) AS first_release, max(release_date) AS last_release
FROM film_actors a JOIN film_actors b USING (movie_id) LEFT JOIN current_movies USING (movie_id)
WHERE a.person_id < b.person_id
GROUP BY ALL
HAVING count(*) > 1
