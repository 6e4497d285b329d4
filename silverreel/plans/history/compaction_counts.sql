-- The compaction report without files_after, which depends on the file sizes aimed for.
SELECT dataset, delivery_date, count(*) AS rows_before, count(DISTINCT batch_file) AS files_before,
       count(DISTINCT export_seq) AS rows_after, (sum(length(lists)) FILTER (copy_no = 1))::BIGINT AS list_chars
FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, export_seq) AS copy_no
    FROM (
        SELECT 'credits' AS dataset, delivery_date, batch_file, export_seq, concat(cast_json, crew_json) AS lists
        FROM bronze_credits
        UNION ALL
        SELECT 'movies', delivery_date, batch_file, export_seq,
               concat(genres, keywords, production_companies, production_countries, spoken_languages)
        FROM bronze_movies
    )
)
GROUP BY dataset, delivery_date
