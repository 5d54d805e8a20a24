SELECT movie_id, city, count(*) AS purchases,
       coalesce(sum(number_of_tickets), 0)::BIGINT AS tickets
FROM tickets
JOIN (SELECT movie_id, flatten(list(cities)) AS shown FROM movie_items GROUP BY movie_id)
    USING (movie_id)
WHERE city IS NOT NULL AND NOT list_contains(shown, city)
GROUP BY movie_id, city
