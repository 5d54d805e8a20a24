WITH cells AS (
    SELECT
        user_location, city, count(*)::DOUBLE AS observed,
        sum(count(*)) OVER (PARTITION BY user_location) AS of_location,
        sum(count(*)) OVER (PARTITION BY city) AS of_city
    FROM located_tickets JOIN known_locations USING (user_location) JOIN cinema_cities USING (city)
    GROUP BY user_location, city
),
totals AS (
    SELECT
        coalesce(sum(observed), 0)::BIGINT AS n,
        greatest(sum(observed * observed / of_location / of_city) - 1, 0) AS phi_squared,
        count(DISTINCT user_location) AS r,
        count(DISTINCT city) AS c
    FROM cells
)
SELECT
    n AS purchases,
    if(least(r, c) > 1, n * phi_squared, NULL) AS chi_square,
    if(least(r, c) > 1, (r - 1) * (c - 1), NULL)::INTEGER AS degrees_of_freedom,
    if(least(r, c) > 1, sqrt(phi_squared / (least(r, c) - 1)), NULL) AS cramers_v
FROM totals
