SELECT user_location, genre, count(*) AS mentions
FROM (SELECT *, unnest(if(genres = [], ['None'], genres)) AS genre FROM located_requests)
GROUP BY user_location, genre
