-- The newest credits row of every film.
SELECT movie_id, title, export_seq
FROM bronze_credits
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY export_seq DESC) = 1
