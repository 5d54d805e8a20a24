-- Percentages are rounded half up in whole numbers, where no tie can be missed.
WITH mentioned AS (
    SELECT user_location, unnest(if(genres = [], ['None'], genres)) AS genre, 1 AS mention
    FROM located_requests
    UNION ALL
    SELECT DISTINCT user_location, 'None', NULL FROM located_requests
),
counts AS (
    SELECT user_location, genre, count(mention) AS mentions,
           sum(count(mention)) OVER (PARTITION BY user_location) AS whole
    FROM mentioned
    GROUP BY user_location, genre
)
SELECT
    user_location, genre, mentions,
    (20000 * mentions + whole) // nullif(2 * whole, 0) / 100 AS pct,
    row_number() OVER (PARTITION BY user_location ORDER BY genre = 'None', genre)::INTEGER AS place
FROM counts
