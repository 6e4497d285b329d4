SELECT ['month', 'year', 'all'][1 + grouping(release_year) + grouping(release_month)] AS level,
       release_year, release_month, count(*) AS films, count(revenue) AS films_with_revenue,
       sum(revenue) AS total_revenue, avg(revenue) AS mean_revenue
FROM (
    SELECT year(release_date)::INTEGER AS release_year, month(release_date)::INTEGER AS release_month, revenue
    FROM current_movies
    WHERE release_date IS NOT NULL
)
GROUP BY ROLLUP (release_year, release_month)
HAVING count(*) > 0
