-- Percentages are rounded half up in whole numbers, where no tie can be missed.
SELECT
    len(genres)::INTEGER AS genre_count,
    count(*) AS movies,
    (20000 * count(*) + whole) // nullif(2 * whole, 0) / 100 AS pct
FROM (SELECT genres, count(*) OVER () AS whole FROM movie_items)
GROUP BY genre_count, whole
