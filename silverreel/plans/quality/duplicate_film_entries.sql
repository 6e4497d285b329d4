SELECT movie_id, title, min(movie_id) OVER same_film AS kept_id, count(*) OVER same_film AS group_size
FROM (SELECT *, regexp_replace(lower(title), '[^\p{L}\p{Nd}]', '', 'g') AS match_title FROM current_movies)
WHERE release_date IS NOT NULL AND match_title <> ''
WINDOW same_film AS (PARTITION BY match_title, release_date)
QUALIFY group_size > 1
