SELECT count(DISTINCT genre) AS genres
FROM (SELECT unnest(genres) AS genre FROM movie_items)
