SELECT id AS person_id, min(name) AS name,
       (dense_rank() OVER (PARTITION BY id ORDER BY release_date NULLS LAST, movie_id))::INTEGER AS film_no,
       movie_id, e.title, release_date, department, job
FROM current_elements e LEFT JOIN current_movies USING (movie_id)
WHERE list_name = 'crew' AND id IS NOT NULL
GROUP BY id, movie_id, e.title, release_date, department, job
