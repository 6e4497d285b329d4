SELECT * FROM silver_movies
UNION ALL
SELECT id::VARCHAR, title, budget::DOUBLE, homepage, original_language, original_title, overview, popularity::FLOAT,
       CASE WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d') AND release_date NOT LIKE '0000%'
            THEN try_cast(release_date AS DATE) END,
       revenue::DOUBLE, try_cast(trunc(runtime) AS INTEGER), status, tagline, vote_average::FLOAT,
       try_cast(vote_count AS INTEGER)
FROM bronze_movies_typed
