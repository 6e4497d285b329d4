-- Every list value of every bronze row.
SELECT unnest(['cast', 'crew']) AS list_name, unnest([cast_json, crew_json]) AS raw_text,
       movie_id, title, export_seq, delivery_date, batch_file
FROM bronze_credits
UNION ALL
SELECT unnest(['genres', 'keywords', 'production_companies', 'production_countries', 'spoken_languages']),
       unnest([genres, keywords, production_companies, production_countries, spoken_languages]),
       id, title, export_seq, delivery_date, batch_file
FROM bronze_movies
