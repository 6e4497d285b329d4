WITH RECURSIVE credited AS (
    SELECT movie_id, person_id FROM film_actors UNION SELECT movie_id, person_id FROM film_crews
), spread(person_id, component_id) USING KEY (person_id) AS (
    SELECT DISTINCT person_id, person_id FROM credited
    UNION ALL
    SELECT c.person_id, min(f.lowest)
    FROM (SELECT movie_id, min(component_id) AS lowest FROM spread JOIN credited USING (person_id) GROUP BY ALL) f
    JOIN credited c USING (movie_id)
    JOIN recurring.spread known ON known.person_id = c.person_id
    WHERE f.lowest < known.component_id
    GROUP BY c.person_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM spread
