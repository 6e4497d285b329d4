SELECT DISTINCT movie_id, name AS genre FROM current_elements WHERE list_name = 'genres' AND name IS NOT NULL
