WITH languages AS (
    SELECT DISTINCT movie_id, unnest([coalesce(iso_639_1, 'XX'), 'ALL']) AS language_code
    FROM current_elements
    WHERE list_name = 'spoken_languages'
), countries AS (
    SELECT DISTINCT movie_id, unnest([coalesce(iso_3166_1, 'XX'), 'ALL']) AS country_code
    FROM current_elements
    WHERE list_name = 'production_countries'
), decades AS (
    SELECT movie_id, revenue, unnest([coalesce(decade::VARCHAR, 'unknown'), 'ALL']) AS decade FROM current_movies
)
SELECT language_code, country_code, decade, count(*) AS films, sum(revenue) AS total_revenue
FROM languages JOIN countries USING (movie_id) JOIN decades USING (movie_id)
GROUP BY ALL
