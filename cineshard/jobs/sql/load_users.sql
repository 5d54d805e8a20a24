SELECT user_id, nullif(user_location, '') AS user_location FROM users
