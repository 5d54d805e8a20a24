SELECT
    user_location,
    row_number() OVER (PARTITION BY user_location ORDER BY sold DESC, actor)::INTEGER AS place,
    actor,
    sold AS tickets
FROM (
    SELECT user_location, actor, coalesce(sum(number_of_tickets), 0)::BIGINT AS sold
    FROM located_tickets
    JOIN (SELECT DISTINCT movie_id, unnest(actors) AS actor FROM credit_items) USING (movie_id)
    GROUP BY user_location, actor
)
QUALIFY place <= 10
