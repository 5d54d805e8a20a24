SELECT
    city,
    row_number() OVER (PARTITION BY city ORDER BY sold DESC, movie_id)::INTEGER AS place,
    movie_id,
    (SELECT min(title) FROM movies m WHERE m.movie_id = s.movie_id) AS title,
    sold AS tickets
FROM (
    SELECT city, movie_id, coalesce(sum(number_of_tickets), 0)::BIGINT AS sold
    FROM tickets JOIN cinema_cities USING (city)
    WHERE movie_id IS NOT NULL
    GROUP BY city, movie_id
) s
QUALIFY place <= 10
