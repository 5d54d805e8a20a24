SELECT
    user_location, actor, count(*) AS mentions, location_requests AS requests,
    row_number() OVER (PARTITION BY user_location ORDER BY count(*) DESC, actor)::INTEGER AS place
FROM (SELECT *, unnest(if(actors = [], ['None'], actors)) AS actor FROM located_requests)
GROUP BY user_location, actor, location_requests
HAVING count(*) > 10
