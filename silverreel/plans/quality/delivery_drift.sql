WITH texts AS (
    SELECT 'movies' AS dataset, delivery_date,
           unnest(['title', 'homepage', 'original_language', 'original_title', 'overview', 'status', 'tagline'])
               AS column_name,
           unnest([title, homepage, original_language, original_title, overview, status, tagline]) AS content
    FROM bronze_movies
    UNION ALL
    SELECT 'credits', delivery_date, 'title', title FROM bronze_credits
), judged AS (
    SELECT dataset, delivery_date, column_name, coalesce(regexp_full_match(content, '[ \t\r\n]*'), true) AS lost
    FROM texts
    UNION ALL
    SELECT 'movies', delivery_date,
           unnest(['movie_id', 'budget', 'popularity', 'release_date', 'revenue', 'runtime', 'vote_average',
                   'vote_count']),
           unnest([movie_id IS NULL, budget IS NULL, popularity IS NULL, release_date IS NULL, revenue IS NULL,
                   runtime IS NULL, vote_average IS NULL, vote_count IS NULL])
    FROM converted_movies
    UNION ALL
    SELECT 'credits', delivery_date, 'movie_id', movie_id IS NULL FROM bronze_credits
    UNION ALL
    SELECT CASE WHEN list_name IN ('cast', 'crew') THEN 'credits' ELSE 'movies' END, delivery_date, list_name,
           coalesce(len(elements), 0) = 0
    FROM parsed_lists
), days AS (
    SELECT dataset, delivery_date, count(*) AS row_count, column_name, count(*) FILTER (lost) AS unusable
    FROM judged
    GROUP BY ALL
), compared AS (
    SELECT today.*, sum(past.row_count) AS rows_before, sum(past.unusable) AS unusable_before
    FROM days today
    LEFT JOIN days past ON (past.dataset, past.column_name) = (today.dataset, today.column_name)
                       AND past.delivery_date < today.delivery_date
    GROUP BY ALL
), pooling AS (
    SELECT *, (unusable + unusable_before) / (row_count + rows_before) AS pooled FROM compared
)
SELECT dataset, delivery_date, row_count, column_name, unusable, unusable / row_count AS share,
       unusable_before / rows_before AS earlier_share,
       (share - earlier_share) / nullif(sqrt(pooled * (1 - pooled) * (1 / row_count + 1 / rows_before)), 0) AS z_score,
       coalesce(abs(z_score) >= 4, false) AS drifted
FROM pooling
