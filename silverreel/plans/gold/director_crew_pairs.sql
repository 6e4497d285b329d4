WITH directed AS (
    SELECT movie_id, person_id AS director_id, count(*) OVER (PARTITION BY person_id) AS director_films
    FROM film_crews
    WHERE directs
)
SELECT director_id, person_id AS member_id, count(*) AS shared_films, director_films, count(*) / director_films AS ratio
FROM directed JOIN film_crews USING (movie_id)
WHERE person_id <> director_id
GROUP BY director_id, person_id, director_films
