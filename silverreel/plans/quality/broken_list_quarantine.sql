SELECT DISTINCT list_name, export_seq, movie_id, batch_file, raw_text
FROM parsed_lists
WHERE elements IS NULL AND regexp_matches(raw_text, '[^ \t\r\n]')
