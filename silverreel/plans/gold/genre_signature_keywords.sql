WITH tagged AS (
    SELECT genre, keyword_id, count(DISTINCT movie_id) OVER () AS all_films,
           count(DISTINCT movie_id) OVER (PARTITION BY genre) AS genre_films,
           count(DISTINCT movie_id) OVER (PARTITION BY keyword_id) AS keyword_films
    FROM film_genres JOIN film_keywords USING (movie_id)
), counted AS (
    SELECT *, count(*) AS films FROM tagged GROUP BY ALL
)
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY films / keyword_films DESC, films DESC, keyword_id))::INTEGER
           AS place,
       keyword_id, films, (films / keyword_films) / (genre_films / all_films) AS lift
FROM counted
WHERE films >= 3 AND films * 100 >= genre_films
QUALIFY place <= 10
