WITH RECURSIVE links AS (
    SELECT DISTINCT user_location, genre, unnest(genres) AS other
    FROM (SELECT user_location, genres, unnest(genres) AS genre FROM located_requests)
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.user_location, r.genre, l.other
    FROM reachable r
    JOIN links l ON l.user_location IS NOT DISTINCT FROM r.user_location AND l.genre = r.other
)
SELECT user_location, genre, min(other) AS group_name, count(*)::INTEGER AS group_size
FROM reachable
GROUP BY user_location, genre
