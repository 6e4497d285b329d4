WITH genres AS (
    SELECT movie_id, list(genre ORDER BY genre) AS genres FROM film_genres GROUP BY movie_id
), countries AS (
    SELECT movie_id, list_sort(list(DISTINCT iso_3166_1)) AS countries
    FROM current_elements
    WHERE list_name = 'production_countries' AND iso_3166_1 <> 'XX'
    GROUP BY movie_id
), crews AS (
    SELECT movie_id, list(person_id ORDER BY person_id) FILTER (directs) AS director_ids, count(*) AS crew_size
    FROM film_crews
    GROUP BY movie_id
), casts AS (
    SELECT movie_id, list(id ORDER BY billing NULLS LAST, id)[1:3] AS lead_ids, count(*) AS cast_size
    FROM (
        SELECT movie_id, id, min(billing) AS billing
        FROM current_elements
        WHERE list_name = 'cast' AND id IS NOT NULL
        GROUP BY movie_id, id
    )
    GROUP BY movie_id
)
SELECT movie_id, title, release_date, budget, revenue, coalesce(g.genres, []) AS genres,
       coalesce(c.countries, []) AS countries, coalesce(director_ids, []) AS director_ids,
       coalesce(lead_ids, []) AS lead_ids, coalesce(cast_size, 0)::INTEGER AS cast_size,
       coalesce(crew_size, 0)::INTEGER AS crew_size
FROM current_movies
LEFT JOIN genres g USING (movie_id) LEFT JOIN countries c USING (movie_id)
LEFT JOIN crews USING (movie_id) LEFT JOIN casts USING (movie_id)
