SELECT movie_id::VARCHAR AS movie_id, coalesce(iso_639_1, 'XX') AS iso_639_1, name
FROM list_elements
WHERE list_name = 'spoken_languages'
