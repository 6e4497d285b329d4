SELECT movie_id::VARCHAR AS movie_id, coalesce(iso_3166_1, 'XX') AS iso_3166_1, name
FROM list_elements
WHERE list_name = 'production_countries'
