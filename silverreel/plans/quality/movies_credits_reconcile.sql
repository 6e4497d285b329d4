SELECT coalesce(m.movie_id, c.movie_id) AS movie_id,
       CASE WHEN c.movie_id IS NULL THEN 'no_credits' WHEN m.movie_id IS NULL THEN 'no_movie'
            ELSE 'title_differs' END AS problem,
       m.title AS movies_title, c.title AS credits_title
FROM current_movies m FULL JOIN current_credits c ON m.movie_id = c.movie_id
WHERE m.movie_id IS NULL OR c.movie_id IS NULL OR m.title IS DISTINCT FROM c.title
