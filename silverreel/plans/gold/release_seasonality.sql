WITH indexed AS (
    SELECT release_date, revenue, revenue / avg(revenue) OVER (PARTITION BY year(release_date)) AS film_index
    FROM current_movies
    WHERE release_date IS NOT NULL AND revenue IS NOT NULL
)
SELECT period_kind, period_no::INTEGER AS period_no, count(*) AS films, median(revenue) AS median_revenue,
       avg(film_index) AS mean_index
FROM (
    SELECT *, unnest(['month', 'weekday']) AS period_kind,
           unnest([month(release_date), isodow(release_date)]) AS period_no
    FROM indexed
)
GROUP BY ALL
