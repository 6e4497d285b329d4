WITH earners AS (
    SELECT year(release_date)::INTEGER AS release_year, revenue,
           row_number() OVER (PARTITION BY release_year ORDER BY revenue DESC) AS place,
           count(*) OVER (PARTITION BY release_year) AS rivals
    FROM current_movies
    WHERE release_date IS NOT NULL AND revenue IS NOT NULL
), gaps AS (
    -- The Gini coefficient by its definition: half the mean difference between two films, over the mean.
    SELECT release_year, avg(abs(a.revenue - b.revenue)) / avg(a.revenue) / 2 AS gini
    FROM earners a JOIN earners b USING (release_year)
    GROUP BY release_year
)
SELECT release_year, count(*) AS films, sum(revenue) AS total_revenue,
       max(revenue) / total_revenue AS top_film_share,
       sum(revenue) FILTER (place <= ceil(rivals / 10)) / total_revenue AS top_tenth_share, gini
FROM earners JOIN gaps USING (release_year)
GROUP BY release_year, gini
