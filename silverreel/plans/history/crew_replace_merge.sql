SELECT movie_id, title, coalesce(credit_id, '0000000000') AS credit_id, department, gender, id, job, name, export_seq
FROM current_elements
WHERE list_name = 'crew'
