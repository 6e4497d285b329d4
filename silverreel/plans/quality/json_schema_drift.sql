WITH objects AS (
    SELECT row_number() OVER () AS element_id, *
    FROM (
        SELECT list_name, delivery_date, unnest(try_cast(raw_text AS JSON) -> '$[*]') AS element
        FROM raw_lists
    )
    WHERE json_type(element) = 'OBJECT'
), fields AS (
    SELECT element_id, list_name, delivery_date, unnest(json_keys(element)) AS field_name,
           unnest(element -> '$.*')::VARCHAR AS content, generate_subscripts(json_keys(element), 1) AS place
    FROM objects
), typed AS (
    SELECT *, CASE WHEN coalesce(content, 'null') = 'null' THEN 'null'
                   WHEN content IN ('true', 'false') THEN 'boolean'
                   WHEN content[1] = '"' THEN 'string'
                   WHEN content[1] = '[' THEN 'array'
                   WHEN content[1] = '{' THEN 'object'
                   WHEN regexp_full_match(content, '-?\d+') THEN 'integer'
                   ELSE 'fraction' END AS json_type
    FROM fields
    QUALIFY place = max(place) OVER (PARTITION BY element_id, field_name)
)
SELECT list_name, field_name, json_type, count(*) AS element_count, min(delivery_date) AS first_delivery,
       list_contains(CASE list_name
           WHEN 'cast' THEN ['cast_id integer', 'character string', 'credit_id string', 'gender integer',
                             'id integer', 'name string', 'order integer']
           WHEN 'crew' THEN ['credit_id string', 'department string', 'gender integer', 'id integer',
                             'job string', 'name string']
           WHEN 'production_countries' THEN ['iso_3166_1 string', 'name string']
           WHEN 'spoken_languages' THEN ['iso_639_1 string', 'name string']
           ELSE ['id integer', 'name string'] END, field_name || ' ' || json_type) AS expected
FROM typed
GROUP BY list_name, field_name, json_type
