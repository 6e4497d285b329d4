WITH sightings AS (
    SELECT movie_id, export_seq, delivery_date, max(export_seq) OVER (PARTITION BY movie_id) AS newest,
           title, homepage, original_language, original_title, overview, status, tagline,
           CASE WHEN budget IS NOT NULL THEN raw.budget END AS budget,
           CASE WHEN popularity IS NOT NULL THEN raw.popularity END AS popularity,
           CASE WHEN release_date IS NOT NULL THEN raw.release_date END AS release_date,
           CASE WHEN revenue IS NOT NULL THEN raw.revenue END AS revenue,
           CASE WHEN runtime IS NOT NULL THEN raw.runtime END AS runtime,
           CASE WHEN vote_average IS NOT NULL THEN raw.vote_average END AS vote_average,
           CASE WHEN vote_count IS NOT NULL THEN raw.vote_count END AS vote_count
    FROM converted_movies
    WHERE movie_id IS NOT NULL
), readable AS (
    UNPIVOT sightings ON COLUMNS(* EXCLUDE (movie_id, export_seq, delivery_date, newest))
    INTO NAME column_name VALUE raw_value
)
SELECT movie_id, column_name, raw_value, export_seq, delivery_date
FROM readable
QUALIFY row_number() OVER (PARTITION BY movie_id, column_name ORDER BY export_seq DESC) = 1 AND export_seq < newest
