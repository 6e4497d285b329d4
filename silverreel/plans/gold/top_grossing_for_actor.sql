SELECT movie_id, title, release_date, revenue
FROM current_movies
WHERE revenue IS NOT NULL
  AND movie_id IN (SELECT movie_id FROM current_elements WHERE list_name = 'cast' AND name = 'Orvane Teskalind')
ORDER BY revenue DESC, movie_id
LIMIT 1
