-- Percentages are rounded half up in whole numbers, where no tie can be missed.
SELECT
    count(*) AS requests,
    count(*) FILTER (
        list_contains(cities, user_location)
        OR user_location = 'Kibuts Gesher' AND list_contains(cities, 'Tiberias')
    ) AS own_city_requests,
    (20000 * own_city_requests + requests) // nullif(2 * requests, 0) / 100 AS own_city_pct
FROM located_requests
