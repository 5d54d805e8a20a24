WITH asked AS (
    SELECT user_id, list_distinct(flatten(list(genres))) AS asked_genres,
           list_distinct(flatten(list(cities))) AS asked_cities
    FROM request_items
    GROUP BY user_id
),
offered AS (SELECT movie_id, flatten(list(genres)) AS genres FROM movie_items GROUP BY movie_id)
SELECT
    user_location,
    count(*) AS purchases,
    count(asked_genres) AS by_searchers,
    count(*) FILTER (list_has_any(genres, asked_genres)) AS genre_asked,
    count(*) FILTER (list_contains(asked_cities, city)) AS city_asked
FROM located_tickets LEFT JOIN asked USING (user_id) LEFT JOIN offered USING (movie_id)
GROUP BY user_location
