-- Percentages are rounded half up in whole numbers, where no tie can be missed.
SELECT
    user_location,
    len(genres)::INTEGER AS genre_count,
    count(*) AS requests,
    (20000 * requests + location_requests) // nullif(2 * location_requests, 0) / 100 AS pct
FROM located_requests
GROUP BY user_location, genre_count, location_requests
