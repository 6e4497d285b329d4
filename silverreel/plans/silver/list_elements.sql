-- One row per list element, or one placeholder per list without elements, before any key is filled.
WITH exploded AS (
    SELECT list_name, movie_id, title, export_seq, coalesce(len(elements), 0) = 0 AS placeholder,
           unnest(CASE WHEN len(elements) > 0 THEN elements ELSE [NULL] END) AS element,
           unnest(range(greatest(len(elements), 1))) AS element_no
    FROM parsed_lists
), fields AS (
    -- Reversed, so that the last of a repeated field is found first.
    SELECT *, list_reverse(json_keys(element)) AS names, list_reverse(element -> '$.*') AS contents,
           list_transform(contents, lambda content: content ->> '$') AS texts,
           list_transform(contents, lambda content: CASE WHEN regexp_full_match(content, '-?\d+')
                                                         THEN try_cast(content AS INTEGER) END) AS integers
    FROM exploded
)
SELECT list_name, movie_id, title, export_seq, element_no, placeholder,
       coalesce(json_type(element) = 'OBJECT', false) AS is_object,
       integers[list_position(names, 'id')] AS id,
       integers[list_position(names, 'cast_id')] AS cast_id,
       integers[list_position(names, 'gender')] AS gender,
       integers[list_position(names, 'order')] AS billing,
       texts[list_position(names, 'name')] AS name,
       texts[list_position(names, 'character')] AS "character",
       texts[list_position(names, 'credit_id')] AS credit_id,
       texts[list_position(names, 'department')] AS department,
       texts[list_position(names, 'job')] AS job,
       texts[list_position(names, 'iso_3166_1')] AS iso_3166_1,
       texts[list_position(names, 'iso_639_1')] AS iso_639_1
FROM fields
