WITH RECURSIVE related AS (
    SELECT movie_a AS one, movie_b AS other FROM shared_casts UNION SELECT movie_b, movie_a FROM shared_casts
), reachable(movie_id, reached) AS (
    SELECT DISTINCT one, one FROM related
    UNION
    SELECT movie_id, other FROM reachable JOIN related ON one = reached
), members AS (
    SELECT movie_id, min(reached) AS series_id FROM reachable GROUP BY movie_id
)
SELECT series_id, count(*) OVER (PARTITION BY series_id) AS films, (row_number() OVER series)::INTEGER AS part_no,
       movie_id, title, release_date, revenue, revenue / lag(revenue) OVER series AS against_previous
FROM members LEFT JOIN current_movies USING (movie_id)
WINDOW series AS (PARTITION BY series_id ORDER BY release_date NULLS LAST, movie_id)
