-- Percentages are rounded half up in whole numbers, where no tie can be missed.
WITH cells AS (
    SELECT
        genre_count,
        genre,
        (SELECT count(*) FROM movie_items) AS whole,
        (SELECT count(*) FROM movie_items WHERE len(genres) = genre_count) AS movies_of_count,
        (SELECT count(*) FROM movie_items
         WHERE len(genres) = genre_count AND list_contains(genres, genre)) AS with_genre
    FROM unnest([1, 2]) AS c(genre_count),
         unnest(['Action', 'Documentary', 'Family', 'Drama']) AS g(genre)
)
SELECT genre_count, genre, movies_of_count, with_genre AS movies,
       (20000 * with_genre + whole) // nullif(2 * whole, 0) / 100 AS pct
FROM cells
