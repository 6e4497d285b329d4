SELECT director_id, films, count(member_id) AS members, count(*) FILTER (shared_films > 1) AS returning_members,
       count(*) FILTER (shared_films = films) AS constant_members,
       coalesce(sum(shared_films) FILTER (shared_films > 1), 0) / sum(shared_films) AS repeat_share,
       members > 0 AND members = constant_members AS always_same
FROM (SELECT person_id AS director_id, count(*) AS films FROM film_crews WHERE directs GROUP BY person_id)
LEFT JOIN director_crew_pairs USING (director_id)
WHERE films > 1
GROUP BY director_id, films
