WITH lists AS (
    SELECT list_name,
           count(*) FILTER (blank) AS no_list,
           count(*) FILTER (len(elements) = 0) AS empty_list,
           count(*) FILTER (elements IS NULL AND NOT blank) AS broken_list
    FROM (SELECT *, regexp_full_match(coalesce(raw_text, ''), '[ \t\r\n]*') AS blank FROM parsed_lists)
    GROUP BY list_name
), members AS (
    SELECT list_name, count(*) AS row_count,
           count(*) FILTER (NOT placeholder AND NOT is_object) AS null_element,
           count(*) FILTER (is_object AND CASE WHEN list_name IN ('cast', 'crew') THEN credit_id
                                               WHEN list_name = 'production_countries' THEN iso_3166_1
                                               WHEN list_name = 'spoken_languages' THEN iso_639_1
                                               ELSE id::VARCHAR END IS NULL) AS missing_key
    FROM list_elements
    GROUP BY list_name
)
SELECT list_name AS table_name, row_count, no_list, empty_list, broken_list, null_element, missing_key,
       no_list + empty_list + broken_list + null_element + missing_key AS imputed_count
FROM lists JOIN members USING (list_name)
