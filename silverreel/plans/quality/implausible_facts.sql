WITH newest AS (
    SELECT * FROM converted_movies
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY export_seq DESC) = 1
), numbers AS (
    SELECT movie_id, status, vote_count AS votes,
           unnest(['budget', 'revenue', 'popularity', 'runtime', 'vote_average', 'vote_count']) AS column_name,
           unnest([budget, revenue, popularity::DOUBLE, runtime, vote_average::DOUBLE, vote_count]) AS value
    FROM newest
), judged AS (
    SELECT movie_id, column_name, unnest([
        CASE WHEN NOT isfinite(value) THEN 'not_finite' END,
        CASE WHEN value < 0 THEN 'negative' END,
        CASE WHEN column_name IN ('budget', 'revenue') AND value > 0 AND value < 1000 THEN 'tiny_amount' END,
        CASE WHEN column_name = 'vote_average' AND isfinite(value) AND value > 10 THEN 'above_ten' END,
        CASE WHEN column_name = 'vote_average' AND value > 0 AND value <= 10 AND votes = 0
             THEN 'rated_without_votes' END,
        CASE WHEN column_name = 'runtime' AND value > 1440 THEN 'longer_than_a_day' END,
        CASE WHEN column_name = 'revenue' AND isfinite(value) AND value > 0 AND status <> 'Released'
             THEN 'earned_before_release' END]) AS rule, value
    FROM numbers
)
SELECT * FROM judged WHERE rule IS NOT NULL
