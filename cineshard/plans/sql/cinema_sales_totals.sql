SELECT
    CASE grouping(city, cinema_id) WHEN 0 THEN 'cinema' WHEN 1 THEN 'city' ELSE 'all' END
        AS total_level,
    city,
    cinema_id,
    count(*) AS purchases,
    coalesce(sum(number_of_tickets), 0)::BIGINT AS tickets,
    count(DISTINCT user_id) AS buyers
FROM tickets
GROUP BY ROLLUP (city, cinema_id)
