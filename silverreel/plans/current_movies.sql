-- The newest movies row of every film. Budget and revenue are null unless known.
SELECT * EXCLUDE (raw) REPLACE (
           CASE WHEN isfinite(budget) AND budget > 0 THEN budget END AS budget,
           CASE WHEN isfinite(revenue) AND revenue > 0 THEN revenue END AS revenue),
       (year(release_date) // 10 * 10)::INTEGER AS decade
FROM converted_movies
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY export_seq DESC) = 1
