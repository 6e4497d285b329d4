WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM film_keywords QUALIFY size >= 5
), compared AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*)::INTEGER AS shared_keywords,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b USING (keyword_id)
    WHERE a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size
)
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id))::INTEGER AS place,
       similar_id, shared_keywords, similarity
FROM compared
WHERE similarity >= 0.5
QUALIFY place <= 5
