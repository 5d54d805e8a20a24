SELECT site, fragment, movie_id, count(*) AS row_count
FROM fragment_rows
GROUP BY site, fragment, movie_id
