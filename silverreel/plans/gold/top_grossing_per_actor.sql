SELECT person_id, name, count(*) OVER actor AS films, sum(revenue) OVER actor AS total_revenue, movie_id, title, revenue
FROM film_actors JOIN current_movies USING (movie_id)
WHERE revenue IS NOT NULL
WINDOW actor AS (PARTITION BY person_id)
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY revenue DESC, movie_id) = 1
