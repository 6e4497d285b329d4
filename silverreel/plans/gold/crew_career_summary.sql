WITH entries AS (
    SELECT *, count(DISTINCT movie_id) FILTER (job IS NOT NULL) OVER (PARTITION BY person_id, job) AS job_films,
           release_date - max(release_date) OVER (
               PARTITION BY person_id ORDER BY film_no RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS pause
    FROM crew_career
)
SELECT person_id, count(DISTINCT movie_id) AS films, count(DISTINCT job) AS jobs,
       first(job ORDER BY job_films DESC, job) AS main_job,
       min(release_date) AS first_release, max(release_date) AS last_release,
       max(pause)::INTEGER AS longest_break_days, min(release_date) FILTER (job = 'Director') AS first_directed
FROM entries
GROUP BY person_id
