SELECT
    user_location,
    coalesce(sum(number_of_tickets) FILTER (city = 'Tiberias'), 0)::BIGINT AS tiberias,
    coalesce(sum(number_of_tickets) FILTER (city = 'Haifa'), 0)::BIGINT AS haifa,
    coalesce(sum(number_of_tickets) FILTER (city = 'Tel Aviv'), 0)::BIGINT AS tel_aviv,
    coalesce(sum(number_of_tickets) FILTER (city = 'Jerusalem'), 0)::BIGINT AS jerusalem,
    coalesce(sum(number_of_tickets) FILTER (city = 'Eilat'), 0)::BIGINT AS eilat,
    tiberias + haifa + tel_aviv + jerusalem + eilat AS total
FROM known_locations LEFT JOIN located_tickets USING (user_location)
GROUP BY user_location
