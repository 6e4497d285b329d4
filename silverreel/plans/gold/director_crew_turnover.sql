WITH directed AS (
    SELECT person_id AS director_id, movie_id,
           (row_number() OVER (PARTITION BY person_id ORDER BY release_date, movie_id))::INTEGER AS film_no
    FROM film_crews JOIN current_movies USING (movie_id)
    WHERE directs AND release_date IS NOT NULL
), hires AS (
    SELECT director_id, movie_id, person_id,
           film_no - lag(film_no) OVER (PARTITION BY director_id, person_id ORDER BY film_no) AS films_since
    FROM directed JOIN film_crews USING (movie_id)
    WHERE person_id <> director_id
), teams AS (
    SELECT director_id, movie_id, film_no, count(person_id) AS team_size, count(*) FILTER (films_since = 1) AS kept,
           count(*) FILTER (films_since > 1) AS returned, count(person_id) - count(films_since) AS newcomers
    FROM directed LEFT JOIN hires USING (director_id, movie_id)
    GROUP BY director_id, movie_id, film_no
)
SELECT *, kept / nullif(lag(team_size) OVER (PARTITION BY director_id ORDER BY film_no), 0) AS retention FROM teams
