SELECT user_location, min(from_year) AS earliest_year
FROM located_requests
GROUP BY user_location
