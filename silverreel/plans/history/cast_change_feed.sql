WITH steps AS (
    SELECT *, lag(export_seq) OVER (PARTITION BY movie_id ORDER BY export_seq) AS earlier_seq
    FROM (
        SELECT DISTINCT movie_id, export_seq, delivery_date
        FROM parsed_lists
        WHERE list_name = 'cast' AND movie_id IS NOT NULL AND elements IS NOT NULL
    )
    QUALIFY earlier_seq IS NOT NULL
), members AS (
    SELECT DISTINCT export_seq AS seen_in, id AS person_id FROM list_elements WHERE list_name = 'cast' AND id IS NOT NULL
)
SELECT movie_id, export_seq, delivery_date, person_id,
       CASE WHEN max(seen_in) = export_seq THEN 'added' ELSE 'removed' END AS change_type
FROM (SELECT *, unnest([export_seq, earlier_seq]) AS seen_in FROM steps) JOIN members USING (seen_in)
GROUP BY movie_id, export_seq, delivery_date, person_id
HAVING count(*) = 1
