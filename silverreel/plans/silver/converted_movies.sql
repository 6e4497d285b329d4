-- Every bronze movies row with its numbers and its date converted; raw is the row as delivered.
WITH patterns AS (
    SELECT '(?i)^\s*([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity|nan))\s*$' AS floating,
           '^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*$' AS plain
)
SELECT id AS movie_id, title,
       try_cast(regexp_extract(budget, floating, 1) AS DOUBLE) AS budget,
       homepage, original_language, original_title, overview,
       try_cast(regexp_extract(popularity, floating, 1) AS FLOAT) AS popularity,
       CASE WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d') AND release_date NOT LIKE '0000%'
            THEN try_cast(release_date AS DATE) END AS release_date,
       try_cast(regexp_extract(revenue, floating, 1) AS DOUBLE) AS revenue,
       try_cast(trunc(try_cast(regexp_extract(runtime, plain, 1) AS DECIMAL(38, 20))) AS INTEGER) AS runtime,
       status, tagline,
       try_cast(regexp_extract(vote_average, floating, 1) AS FLOAT) AS vote_average,
       try_cast(trunc(try_cast(regexp_extract(vote_count, plain, 1) AS DECIMAL(38, 20))) AS INTEGER) AS vote_count,
       export_seq, delivery_date, landed_at, raw
FROM bronze_movies AS raw, patterns
