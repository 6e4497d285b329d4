SELECT * EXCLUDE (export_seq, delivery_date, landed_at, raw) REPLACE (movie_id::VARCHAR AS movie_id)
FROM converted_movies
