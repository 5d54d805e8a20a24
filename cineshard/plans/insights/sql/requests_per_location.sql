SELECT user_location, count(*) AS requests
FROM queries JOIN users USING (user_id)
GROUP BY user_location
