WITH mentions AS (
    SELECT movie_id, id AS company_id, name, count(name) OVER (PARTITION BY id, name) AS votes
    FROM current_elements
    WHERE list_name = 'production_companies' AND id <> -9999
), names AS (
    SELECT company_id, first(name ORDER BY votes DESC, name) AS name FROM mentions GROUP BY company_id
), stakes AS (
    SELECT DISTINCT company_id, movie_id, budget, revenue, budget IS NOT NULL AND revenue IS NOT NULL AS priced
    FROM mentions JOIN current_movies USING (movie_id)
)
SELECT company_id, name, count(*) AS films, count(*) FILTER (priced) AS priced_films,
       sum(budget) FILTER (priced) AS total_budget, sum(revenue) FILTER (priced) AS total_revenue,
       median(revenue / budget) AS median_multiple, avg((revenue > budget)::INTEGER) AS profitable_share
FROM stakes JOIN names USING (company_id)
GROUP BY company_id, name
