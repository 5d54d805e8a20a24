SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INTEGER AS place, genre,
       count(*) AS movies
FROM (SELECT genres[1] AS genre FROM movie_items WHERE len(genres) = 1)
GROUP BY genre
QUALIFY place <= 3
