SELECT * EXCLUDE (delivery_date, landed_at, raw) REPLACE (movie_id::VARCHAR AS movie_id)
FROM converted_movies
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY export_seq DESC) = 1
