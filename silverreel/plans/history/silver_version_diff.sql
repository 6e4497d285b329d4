WITH earlier AS (
    SELECT * FROM converted_movies
    WHERE landed_at < TIMESTAMP '2024-04-05'
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY export_seq DESC) = 1
)
SELECT l.movie_id, CASE WHEN e.movie_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_type,
       CASE WHEN e.movie_id IS NOT NULL THEN concat_ws(',',
           CASE WHEN e.budget IS DISTINCT FROM l.budget THEN 'budget' END,
           CASE WHEN e.homepage IS DISTINCT FROM l.homepage THEN 'homepage' END,
           CASE WHEN e.original_language IS DISTINCT FROM l.original_language THEN 'original_language' END,
           CASE WHEN e.original_title IS DISTINCT FROM l.original_title THEN 'original_title' END,
           CASE WHEN e.overview IS DISTINCT FROM l.overview THEN 'overview' END,
           CASE WHEN e.popularity IS DISTINCT FROM l.popularity THEN 'popularity' END,
           CASE WHEN e.release_date IS DISTINCT FROM l.release_date THEN 'release_date' END,
           CASE WHEN e.revenue IS DISTINCT FROM l.revenue THEN 'revenue' END,
           CASE WHEN e.runtime IS DISTINCT FROM l.runtime THEN 'runtime' END,
           CASE WHEN e.status IS DISTINCT FROM l.status THEN 'status' END,
           CASE WHEN e.tagline IS DISTINCT FROM l.tagline THEN 'tagline' END,
           CASE WHEN e.title IS DISTINCT FROM l.title THEN 'title' END,
           CASE WHEN e.vote_average IS DISTINCT FROM l.vote_average THEN 'vote_average' END,
           CASE WHEN e.vote_count IS DISTINCT FROM l.vote_count THEN 'vote_count' END) END AS changed_columns
FROM movies_upsert l LEFT JOIN earlier e ON e.movie_id::VARCHAR = l.movie_id
WHERE changed_columns IS DISTINCT FROM ''
