WITH mentions AS (
    SELECT list_name, movie_id, name,
           CASE list_name WHEN 'production_countries' THEN nullif(iso_3166_1, 'XX')
                          WHEN 'spoken_languages' THEN nullif(iso_639_1, 'XX')
                          ELSE nullif(id, -9999)::VARCHAR END AS label_key
    FROM current_elements
    WHERE list_name NOT IN ('cast', 'crew')
)
SELECT list_name, label_key, first(name ORDER BY votes DESC, name) AS name, count(DISTINCT name) AS spellings,
       count(DISTINCT movie_id) AS films
FROM (SELECT *, count(name) OVER (PARTITION BY list_name, label_key, name) AS votes FROM mentions)
WHERE label_key IS NOT NULL
GROUP BY list_name, label_key
