SELECT movie_id, title, cast_id, "character", coalesce(credit_id, '0000000000') AS credit_id, gender, id, name
FROM list_elements
WHERE list_name = 'cast'
