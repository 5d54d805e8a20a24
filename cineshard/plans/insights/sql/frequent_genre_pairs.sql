SELECT genres[1] AS first_genre, genres[2] AS second_genre, count(*) AS requests
FROM located_requests
WHERE user_location = 'Tel Aviv' AND len(genres) = 2
GROUP BY first_genre, second_genre
HAVING count(*) > 800
