WITH measured AS (
    SELECT 'cast' AS table_name, [*COLUMNS(*)] AS figures FROM (
        SELECT (first(alias(COLUMNS(*))), first(typeof(COLUMNS(*))), count(*) - count(COLUMNS(*)),
                count(DISTINCT COLUMNS(*))) FROM silver_cast)
    UNION ALL
    SELECT 'crew', [*COLUMNS(*)] FROM (
        SELECT (first(alias(COLUMNS(*))), first(typeof(COLUMNS(*))), count(*) - count(COLUMNS(*)),
                count(DISTINCT COLUMNS(*))) FROM silver_crew)
    UNION ALL
    SELECT 'movies', [*COLUMNS(*)] FROM (
        SELECT (first(alias(COLUMNS(*))), first(typeof(COLUMNS(*))), count(*) - count(COLUMNS(*)),
                count(DISTINCT COLUMNS(*))) FROM silver_movies)
    UNION ALL
    SELECT 'genres', [*COLUMNS(*)] FROM (
        SELECT (first(alias(COLUMNS(*))), first(typeof(COLUMNS(*))), count(*) - count(COLUMNS(*)),
                count(DISTINCT COLUMNS(*))) FROM silver_genres)
    UNION ALL
    SELECT 'keywords', [*COLUMNS(*)] FROM (
        SELECT (first(alias(COLUMNS(*))), first(typeof(COLUMNS(*))), count(*) - count(COLUMNS(*)),
                count(DISTINCT COLUMNS(*))) FROM silver_keywords)
    UNION ALL
    SELECT 'production_companies', [*COLUMNS(*)] FROM (
        SELECT (first(alias(COLUMNS(*))), first(typeof(COLUMNS(*))), count(*) - count(COLUMNS(*)),
                count(DISTINCT COLUMNS(*))) FROM silver_production_companies)
    UNION ALL
    SELECT 'production_countries', [*COLUMNS(*)] FROM (
        SELECT (first(alias(COLUMNS(*))), first(typeof(COLUMNS(*))), count(*) - count(COLUMNS(*)),
                count(DISTINCT COLUMNS(*))) FROM silver_production_countries)
    UNION ALL
    SELECT 'spoken_languages', [*COLUMNS(*)] FROM (
        SELECT (first(alias(COLUMNS(*))), first(typeof(COLUMNS(*))), count(*) - count(COLUMNS(*)),
                count(DISTINCT COLUMNS(*))) FROM silver_spoken_languages)
)
SELECT table_name, figure[1] AS column_name, position::INTEGER AS position,
       CASE figure[2] WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(figure[2]) END AS data_type,
       figure[3] AS null_count, figure[4] AS distinct_count
FROM (SELECT table_name, unnest(figures) AS figure, generate_subscripts(figures, 1) AS position FROM measured)
