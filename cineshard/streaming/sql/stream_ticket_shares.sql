SELECT *, tickets / nullif(sum(tickets) OVER (PARTITION BY user_location), 0) AS share
FROM (
    SELECT user_location, city, coalesce(sum(number_of_tickets), 0)::BIGINT AS tickets
    FROM located_tickets JOIN known_locations USING (user_location) JOIN cinema_cities USING (city)
    GROUP BY user_location, city
)
