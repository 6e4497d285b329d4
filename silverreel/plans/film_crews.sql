SELECT movie_id, id AS person_id, coalesce(bool_or(job = 'Director'), false) AS directs
FROM current_elements
WHERE list_name = 'crew' AND id IS NOT NULL
GROUP BY movie_id, id
