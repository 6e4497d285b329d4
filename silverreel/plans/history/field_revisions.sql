WITH versions AS (
    SELECT DISTINCT * EXCLUDE (raw, delivery_date, landed_at) FROM converted_movies WHERE movie_id IS NOT NULL
), facts AS (
    SELECT * FROM (SELECT movie_id, export_seq, COLUMNS(* EXCLUDE (movie_id, export_seq))::VARCHAR FROM versions)
    UNPIVOT INCLUDE NULLS (later FOR column_name IN (COLUMNS(* EXCLUDE (movie_id, export_seq))))
), steps AS (
    SELECT *, lag(later) OVER film AS earlier
    FROM facts
    WINDOW film AS (PARTITION BY movie_id, column_name ORDER BY export_seq)
    QUALIFY row_number() OVER film > 1
)
SELECT column_name, count(*) AS redeliveries,
       count(*) FILTER (earlier IS NULL AND later IS NOT NULL) AS filled,
       count(*) FILTER (earlier IS NOT NULL AND later IS NULL) AS cleared,
       count(*) FILTER (earlier <> later) AS changed,
       (filled + cleared + changed) / redeliveries AS revised_share
FROM steps
GROUP BY column_name
