SELECT genre, count(*) AS films, count(revenue) AS films_with_revenue, sum(revenue) AS total_revenue,
       avg(revenue) AS mean_revenue, median(revenue) AS median_revenue, max(revenue) AS max_revenue
FROM film_genres JOIN current_movies USING (movie_id)
GROUP BY genre
