SELECT *, tickets / nullif(sum(tickets) OVER (PARTITION BY user_location), 0) AS share
FROM (
    SELECT user_location, city, coalesce(sum(number_of_tickets), 0)::BIGINT AS tickets
    FROM (FROM known_locations, cinema_cities) LEFT JOIN located_tickets USING (user_location, city)
    GROUP BY user_location, city
)
