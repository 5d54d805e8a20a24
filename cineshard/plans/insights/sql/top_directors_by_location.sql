SELECT
    user_location,
    row_number() OVER (PARTITION BY user_location ORDER BY count(*) DESC, name)::INTEGER AS place,
    name AS director, count(*) AS mentions, location_requests AS requests
FROM (SELECT *, unnest(if(director = [], ['None'], director)) AS name FROM located_requests)
GROUP BY user_location, name, location_requests
HAVING count(*) > 10
QUALIFY place <= 5
