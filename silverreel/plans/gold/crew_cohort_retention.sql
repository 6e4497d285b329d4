WITH careers AS (
    SELECT person_id, min(year(release_date)) AS debut, max(year(release_date)) AS last_year
    FROM film_crews JOIN current_movies USING (movie_id)
    WHERE release_date IS NOT NULL
    GROUP BY person_id
), steps AS (
    SELECT *, unnest(generate_series(0, (SELECT max(last_year) FROM careers) - debut, 5)) AS years_after FROM careers
)
SELECT (debut // 10 * 10)::INTEGER AS debut_decade, years_after::INTEGER AS years_after, count(*) AS observed,
       count(*) FILTER (last_year - debut >= years_after) AS still_working, still_working / observed AS retention
FROM steps
GROUP BY 1, 2
