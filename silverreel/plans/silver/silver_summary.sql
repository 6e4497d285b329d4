SELECT table_name, count(silver_rows.table_name) AS row_count, count(DISTINCT movie_id) AS film_count,
       count(*) FILTER (imputed) AS imputed_count
FROM unnest(['cast', 'crew', 'movies', 'genres', 'keywords', 'production_companies', 'production_countries',
             'spoken_languages']) AS names (table_name)
LEFT JOIN silver_rows USING (table_name)
GROUP BY table_name
