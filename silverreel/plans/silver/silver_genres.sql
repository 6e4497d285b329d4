SELECT movie_id::VARCHAR AS movie_id, coalesce(id, -9999) AS id, name
FROM list_elements
WHERE list_name = 'genres'
