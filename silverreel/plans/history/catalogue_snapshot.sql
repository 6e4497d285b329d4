WITH lists AS (
    SELECT unnest(['cast', 'crew', 'genres', 'keywords', 'production_companies', 'production_countries',
                   'spoken_languages']) AS list_name
)
SELECT list_name, count(DISTINCT movie_id) AS films,
       count(DISTINCT movie_id) FILTER (NOT placeholder) AS films_with_elements,
       count(*) FILTER (NOT placeholder) AS elements
FROM lists LEFT JOIN current_elements USING (list_name)
GROUP BY list_name
