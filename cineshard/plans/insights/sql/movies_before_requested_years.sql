SELECT
    user_location,
    earliest_year,
    (SELECT count(*) FROM clean_movies WHERE release_year < earliest_year) AS movies_before,
    (SELECT count(*) FROM clean_movies WHERE release_year >= earliest_year) AS movies_in_range
FROM (
    SELECT user_location, min(from_year) AS earliest_year
    FROM located_requests
    WHERE from_year IS NOT NULL
    GROUP BY user_location
)
