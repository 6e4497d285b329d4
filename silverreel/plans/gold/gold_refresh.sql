SELECT 'top_grossing_per_actor' AS table_name, count(*) AS row_count FROM top_grossing_per_actor
UNION ALL SELECT 'genre_revenue', count(*) FROM genre_revenue
UNION ALL SELECT 'release_period_revenue', count(*) FROM release_period_revenue
UNION ALL SELECT 'director_crew_pairs', count(*) FROM director_crew_pairs
UNION ALL SELECT 'crew_career', count(*) FROM crew_career
