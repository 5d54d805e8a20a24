SELECT site, genre, count(request) AS requests, count(DISTINCT stored) AS stored_movies,
       count(purchase) AS purchases
FROM (
    SELECT site, unnest(list_distinct(genres)) AS genre, 1 AS request FROM site_requests
    UNION ALL BY NAME
    SELECT site, unnest(genres) AS genre, movie_id AS stored FROM stored_rows
    UNION ALL BY NAME
    SELECT site, genre, 1 AS purchase
    FROM site_tickets
    JOIN (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM movie_items) USING (movie_id)
)
GROUP BY site, genre
