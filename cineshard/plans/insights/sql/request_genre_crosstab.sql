-- Percentages are rounded half up in whole numbers, where no tie can be missed.
WITH cells AS (
    SELECT *, unnest([1, 2, 3]) AS genre_count
    FROM (VALUES ('Kibuts Gesher', 'Documentary'), ('Kibuts Gesher', 'Family'),
                 ('Tel Aviv', 'Action'), ('Haifa', 'Drama')) AS f(user_location, genre)
)
SELECT
    user_location, genre, genre_count,
    count(*) FILTER (len(genres) = genre_count) AS requests_of_count,
    count(*) FILTER (len(genres) = genre_count AND list_contains(genres, genre)) AS requests,
    (20000 * requests + count(user_id)) // nullif(2 * count(user_id), 0) / 100 AS pct
FROM cells LEFT JOIN located_requests USING (user_location)
GROUP BY user_location, genre, genre_count
