SELECT count(*) AS requests, coalesce(list_unique(flatten(list(r.genres))), 0)::BIGINT AS genres
FROM located_requests r
WHERE user_location = 'Haifa' AND len(r.genres) = 3 AND list_contains(r.genres, 'Drama')
