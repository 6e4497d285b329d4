SELECT credit_id, count(*) AS uses, count(DISTINCT movie_id) > 1 AS across_films,
       count(DISTINCT id) > 1 AS across_people, min(movie_id) AS first_movie_id
FROM current_elements
WHERE list_name IN ('cast', 'crew') AND credit_id <> '0000000000'
GROUP BY credit_id
HAVING uses > 1
