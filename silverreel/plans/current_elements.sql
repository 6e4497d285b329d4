-- The list elements of every film's newest rows, each row taken once.
SELECT DISTINCT *
FROM list_elements
WHERE movie_id IS NOT NULL
QUALIFY export_seq = max(export_seq) OVER (PARTITION BY list_name, movie_id)
