WITH producing AS (
    SELECT *, count(*) OVER (PARTITION BY country) AS country_films
    FROM (
        SELECT DISTINCT movie_id, iso_3166_1 AS country
        FROM current_elements
        WHERE list_name = 'production_countries' AND iso_3166_1 <> 'XX'
    )
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS films, sum(revenue) AS total_revenue,
       count(*) / (max(a.country_films) + max(b.country_films) - count(*)) AS overlap
FROM producing a JOIN producing b USING (movie_id) JOIN current_movies USING (movie_id)
WHERE a.country < b.country
GROUP BY a.country, b.country
