WITH ranked AS (
    SELECT *, rank() OVER (ORDER BY day) + (count(*) OVER (PARTITION BY day) - 1) / 2 AS day_rank,
           rank() OVER (ORDER BY revenue) + (count(*) OVER (PARTITION BY revenue) - 1) / 2 AS revenue_rank
    FROM (SELECT release_date - DATE '1970-01-01' AS day, revenue FROM current_movies)
    WHERE day IS NOT NULL AND revenue IS NOT NULL
), fitted AS (
    SELECT count(*) AS films, count(DISTINCT day) > 1 AND count(DISTINCT revenue) > 1 AS varies,
           corr(day, revenue) AS pearson, corr(day_rank, revenue_rank) AS spearman, regr_slope(revenue, day) AS slope
    FROM ranked
)
SELECT films, if(varies, pearson, NULL) AS pearson, if(varies, spearman, NULL) AS spearman,
       if(varies, slope, NULL) AS revenue_per_day
FROM fitted
