-- The list values with their elements, which are null if the text is no list of objects.
-- Text that is not strict JSON has its single quotes replaced and is cut after its first value.
WITH pieces AS (
    SELECT raw_text, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (
        SELECT DISTINCT raw_text, regexp_extract_all(
            raw_text, $$(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"'\[\]{}]+|.$$) AS tokens
        FROM raw_lists
        WHERE NOT json_valid(raw_text)
    )
), nested AS (
    SELECT *, sum(CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END)
                  OVER (PARTITION BY raw_text ORDER BY place) AS depth
    FROM pieces
), first_value_only AS (
    SELECT * FROM nested
    QUALIFY place <= min(place) FILTER (depth = 0 AND token IN (']', '}')) OVER (PARTITION BY raw_text)
), repaired AS (
    SELECT raw_text, string_agg(
        CASE WHEN token LIKE $$'%'$$
             THEN '"' || regexp_replace(replace(token[2:-2], $$\'$$, $$'$$), $$\\?"$$, $$\\"$$, 'g') || '"'
             ELSE token END, '' ORDER BY place) AS repaired_text
    FROM first_value_only
    GROUP BY raw_text
), split AS (
    SELECT *, try_cast(coalesce(repaired_text, raw_text) AS JSON) AS document,
           CASE json_type(document) WHEN 'OBJECT' THEN [document] WHEN 'ARRAY' THEN document -> '$[*]' END AS items
    FROM raw_lists LEFT JOIN repaired USING (raw_text)
)
SELECT * EXCLUDE (repaired_text, document, items),
       CASE WHEN len(list_filter(items, lambda item: json_type(item) NOT IN ('OBJECT', 'NULL'))) = 0
            THEN items END AS elements
FROM split
