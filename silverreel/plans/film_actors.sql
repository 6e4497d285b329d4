SELECT movie_id, id AS person_id, min(name) AS name
FROM current_elements
WHERE list_name = 'cast' AND id IS NOT NULL
GROUP BY movie_id, id
