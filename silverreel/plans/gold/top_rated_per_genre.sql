WITH scored AS (
    SELECT movie_id, title, vote_count,
           (vote_count * vote_average::DOUBLE + 100 * avg(vote_average::DOUBLE) OVER ()) / (vote_count::DOUBLE + 100)
               AS score
    FROM current_movies
    WHERE vote_count > 0 AND vote_average BETWEEN 0 AND 10
)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY score DESC, movie_id))::INTEGER AS place,
       movie_id, title, vote_count, score
FROM scored JOIN film_genres USING (movie_id)
QUALIFY place <= 10
