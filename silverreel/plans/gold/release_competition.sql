SELECT f.movie_id, f.release_date, count(*) - 1 AS rivals,
       coalesce(sum(r.revenue) FILTER (r.movie_id <> f.movie_id), 0) AS rival_revenue,
       f.revenue / (f.revenue + rival_revenue) AS market_share
FROM current_movies f
JOIN current_movies r
  ON r.original_language = f.original_language AND r.release_date BETWEEN f.release_date - 7 AND f.release_date + 7
GROUP BY f.movie_id, f.release_date, f.revenue
