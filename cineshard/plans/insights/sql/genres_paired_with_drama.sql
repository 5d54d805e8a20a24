WITH pairs AS (SELECT * FROM movie_items WHERE len(genres) = 2 AND list_contains(genres, 'Drama'))
SELECT
    (SELECT count(*) FROM pairs) AS movies,
    (SELECT count(DISTINCT g) FROM (SELECT unnest(genres) AS g FROM pairs)) AS paired_genres,
    (SELECT count(DISTINCT g) FROM (SELECT unnest(genres) AS g FROM movie_items)) AS all_genres
