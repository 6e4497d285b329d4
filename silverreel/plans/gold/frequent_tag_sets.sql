WITH tagged AS (
    SELECT movie_id, 'g:' || genre AS tag FROM film_genres
    UNION ALL
    SELECT movie_id, 'k:' || keyword_id FROM film_keywords
), twos AS (
    SELECT movie_id, [a.tag, b.tag] AS members FROM tagged a JOIN tagged b USING (movie_id) WHERE a.tag < b.tag
), threes AS (
    SELECT movie_id, list_append(members, tag) AS members FROM twos JOIN tagged USING (movie_id) WHERE members[2] < tag
), fours AS (
    SELECT movie_id, list_append(members, tag) FROM threes JOIN tagged USING (movie_id) WHERE members[3] < tag
)
SELECT array_to_string(members, '|') AS tags, len(members)::INTEGER AS tag_count, count(*) AS films,
       avg(revenue) AS mean_revenue
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) JOIN current_movies USING (movie_id)
GROUP BY members
HAVING count(*) >= 5 AND count(*) * 200 >= (SELECT count(DISTINCT movie_id) FROM tagged)
