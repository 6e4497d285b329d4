WITH starts AS (
    SELECT id AS person_id, job, min(release_date) AS since
    FROM current_elements JOIN current_movies USING (movie_id)
    WHERE list_name = 'crew' AND id IS NOT NULL AND job IS NOT NULL AND release_date IS NOT NULL
    GROUP BY id, job
), moves AS (
    SELECT lag(job) OVER career AS from_job, job AS to_job, since - lag(since) OVER career AS days
    FROM starts
    WINDOW career AS (PARTITION BY person_id ORDER BY since, job)
)
SELECT from_job, to_job, count(*) AS people, avg(days) / 365.25 AS mean_years
FROM moves
WHERE days > 0
GROUP BY from_job, to_job
