WITH priced AS (
    SELECT movie_id, ln(revenue) AS y, ln(budget) AS x
    FROM current_movies
    WHERE revenue IS NOT NULL AND budget IS NOT NULL
), fitted AS (
    SELECT movie_id, y - avg(y) OVER () - coalesce(regr_slope(y, x) OVER (), 0) * (x - avg(x) OVER ()) AS excess
    FROM priced
)
SELECT person_id, count(*) AS films, exp(sum(excess) / (count(*) + 5)) AS lift
FROM film_actors JOIN fitted USING (movie_id)
GROUP BY person_id
HAVING films >= 3
