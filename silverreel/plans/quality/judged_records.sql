-- Every delivered record split into its fields, with the reason if it cannot be loaded.
WITH records AS (
    SELECT 'credits' AS dataset, 4 AS width, * FROM credits_csv
    UNION ALL
    SELECT 'movies', 20, * FROM movies_csv
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(csv_text || ',', '((?:[^",]|"[^"]*")*),', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM records
    WHERE record_no <> 0
)
SELECT *, CASE WHEN len(regexp_extract_all(csv_text, '"')) % 2 = 1 THEN 'open_quote'
               WHEN len(fields) <> width THEN 'field_count'
               WHEN NOT regexp_full_match(fields[1], '-?\d+') THEN 'bad_id'
               WHEN fields[1] IS NOT NULL AND try_cast(fields[1] AS BIGINT) IS NULL THEN 'bad_id' END AS reason
FROM split
