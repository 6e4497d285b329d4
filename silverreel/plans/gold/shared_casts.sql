WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM film_actors QUALIFY size >= 5
)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*)::INTEGER AS shared_actors,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (person_id)
WHERE a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id, a.size, b.size
HAVING similarity >= 0.5
