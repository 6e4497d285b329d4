SELECT DISTINCT movie_id, id AS keyword_id FROM current_elements WHERE list_name = 'keywords' AND id <> -9999
