WITH earning AS (
    SELECT movie_id, genre, year(release_date)::INTEGER AS release_year, revenue
    FROM film_genres JOIN current_movies USING (movie_id)
    WHERE release_date IS NOT NULL AND revenue IS NOT NULL
), years AS (
    SELECT release_year, sum(revenue) AS year_revenue
    FROM (SELECT DISTINCT movie_id, release_year, revenue FROM earning)
    GROUP BY release_year
), cells AS (
    SELECT genre, release_year, count(*) AS films, sum(revenue) AS revenue FROM earning GROUP BY ALL
)
SELECT c.*, revenue / year_revenue AS share,
       (SELECT 1 + count(*) FROM cells o WHERE o.release_year = c.release_year AND o.revenue > c.revenue)::INTEGER
           AS year_rank,
       revenue / (SELECT o.revenue FROM cells o WHERE o.genre = c.genre AND o.release_year = c.release_year - 1)
           AS growth_factor,
       (SELECT sum(o.revenue) FROM cells o
        WHERE o.genre = c.genre AND o.release_year BETWEEN c.release_year - 4 AND c.release_year) AS five_year_revenue
FROM cells c JOIN years y ON y.release_year = c.release_year
