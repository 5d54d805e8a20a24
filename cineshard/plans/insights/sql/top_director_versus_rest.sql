-- Percentages are rounded half up in whole numbers, where no tie can be missed.
SELECT
    user_location, name AS top_director, count(*) AS mentions, location_requests AS requests,
    (20000 * mentions + requests) // nullif(2 * requests, 0) / 100 AS top_pct,
    round(100 - top_pct, 2) AS rest_pct
FROM (SELECT *, unnest(if(director = [], ['None'], director)) AS name FROM located_requests)
GROUP BY user_location, name, location_requests
HAVING count(*) > 10
QUALIFY row_number() OVER (PARTITION BY user_location ORDER BY count(*) DESC, name) = 1
