WITH delivered AS (
    SELECT DISTINCT movie_id, title, status, release_date, budget, revenue, export_seq, delivery_date
    FROM converted_movies
    WHERE movie_id IS NOT NULL
), openings AS (
    SELECT * FROM delivered
    QUALIFY lag((title, status, release_date, budget, revenue)) OVER (PARTITION BY movie_id ORDER BY export_seq)
        IS DISTINCT FROM (title, status, release_date, budget, revenue)
)
SELECT movie_id, (row_number() OVER film)::INTEGER AS version_no, title, status, release_date, budget, revenue,
       export_seq AS from_seq, lead(export_seq) OVER film AS to_seq,
       delivery_date AS valid_from, lead(delivery_date) OVER film AS valid_to, to_seq IS NULL AS is_current
FROM openings
WINDOW film AS (PARTITION BY movie_id ORDER BY export_seq)
