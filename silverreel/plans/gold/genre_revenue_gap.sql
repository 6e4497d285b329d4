WITH films AS (
    SELECT list(genre) AS genres, ln(revenue) AS y
    FROM film_genres JOIN current_movies USING (movie_id)
    WHERE revenue IS NOT NULL
    GROUP BY movie_id, revenue
), sides AS (
    SELECT genre, count(*) AS films, avg(y) AS mean, var_samp(y) / count(*) AS noise,
           (SELECT {'mean': avg(y), 'noise': var_samp(y) / count(*)}
            FROM films WHERE NOT list_contains(genres, genre)) AS rest
    FROM (SELECT unnest(genres) AS genre, y FROM films)
    GROUP BY genre
)
SELECT genre, films, exp(mean) AS typical_revenue, exp(mean - rest.mean) AS against_others,
       (mean - rest.mean) / nullif(sqrt(noise + rest.noise), 0) AS t_score
FROM sides
