WITH credited AS (
    SELECT movie_id, id, if(list_name = 'cast', 'Acting', department) AS department,
           list(DISTINCT gender) FILTER (gender IN (1, 2)) AS stated
    FROM current_elements
    WHERE list_name IN ('cast', 'crew') AND id IS NOT NULL
    GROUP BY ALL
)
SELECT decade, department, count(*) FILTER (stated = [1]) AS female_credits,
       count(*) FILTER (stated = [2]) AS male_credits, count(*) - female_credits - male_credits AS unknown_credits,
       female_credits / nullif(female_credits + male_credits, 0) AS female_share
FROM credited JOIN current_movies USING (movie_id)
WHERE decade IS NOT NULL AND department IS NOT NULL
GROUP BY decade, department
