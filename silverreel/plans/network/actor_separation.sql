WITH RECURSIVE busiest AS (
    SELECT person_id AS source_id FROM film_actors GROUP BY person_id ORDER BY count(*) DESC, person_id LIMIT 1
), reached(person_id, degrees) USING KEY (person_id) AS (
    SELECT source_id, 0 FROM busiest
    UNION ALL
    SELECT DISTINCT b.person_id, f.degrees + 1
    FROM (SELECT DISTINCT movie_id, degrees FROM reached JOIN film_actors USING (person_id)) f
    JOIN film_actors b USING (movie_id)
    WHERE b.person_id NOT IN (SELECT person_id FROM recurring.reached)
)
SELECT DISTINCT person_id, source_id, degrees FROM film_actors LEFT JOIN reached USING (person_id), busiest
