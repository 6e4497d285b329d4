WITH mentions AS (
    SELECT *, count(name) OVER (PARTITION BY id, name) AS votes
    FROM current_elements
    WHERE list_name IN ('cast', 'crew') AND id IS NOT NULL
), people AS (
    SELECT id AS person_id, first(name ORDER BY votes DESC, name) AS name, count(DISTINCT name) AS spellings,
           CASE sign(count(*) FILTER (gender = 1) - count(*) FILTER (gender = 2))
               WHEN 1 THEN 1 WHEN -1 THEN 2 ELSE 0 END AS gender,
           count(DISTINCT movie_id) FILTER (list_name = 'cast') AS cast_films,
           count(DISTINCT movie_id) FILTER (list_name = 'crew') AS crew_films
    FROM mentions
    GROUP BY id
)
SELECT *, greatest(count(name) OVER (PARTITION BY name) - 1, 0) AS namesakes FROM people
