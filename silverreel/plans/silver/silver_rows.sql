-- Every row of every silver table: its film, whether its key is the fill value, and whether it says nothing else.
SELECT 'movies' AS table_name, movie_id::BIGINT AS movie_id, false AS imputed, false AS bare FROM silver_movies
UNION ALL
SELECT 'cast', movie_id, credit_id = '0000000000',
       coalesce(cast_id, gender, id) IS NULL AND coalesce("character", name) IS NULL
FROM silver_cast
UNION ALL
SELECT 'crew', movie_id, credit_id = '0000000000',
       coalesce(gender, id) IS NULL AND coalesce(department, job, name) IS NULL
FROM silver_crew
UNION ALL
SELECT 'genres', movie_id::BIGINT, id = -9999, name IS NULL FROM silver_genres
UNION ALL
SELECT 'keywords', movie_id::BIGINT, id = -9999, name IS NULL FROM silver_keywords
UNION ALL
SELECT 'production_companies', movie_id::BIGINT, id = -9999, name IS NULL FROM silver_production_companies
UNION ALL
SELECT 'production_countries', movie_id::BIGINT, iso_3166_1 = 'XX', name IS NULL FROM silver_production_countries
UNION ALL
SELECT 'spoken_languages', movie_id::BIGINT, iso_639_1 = 'XX', name IS NULL FROM silver_spoken_languages
