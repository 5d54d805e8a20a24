WITH top_genres AS (
    SELECT user_location, genre
    FROM (SELECT user_location, unnest(genres) AS genre FROM located_requests)
    GROUP BY user_location, genre
    QUALIFY row_number() OVER (PARTITION BY user_location ORDER BY count(*) DESC, genre) = 1
),
bought AS (
    SELECT user_location, sum(number_of_tickets) AS sold FROM located_tickets GROUP BY user_location
)
SELECT
    r.user_location,
    count(*) AS requests,
    count(*) FILTER (
        list_contains(cities, r.user_location)
        OR r.user_location = 'Kibuts Gesher' AND list_contains(cities, 'Tiberias')
    ) AS own_city,
    min(from_year) AS earliest_year,
    any_value(g.genre) AS top_genre,
    count(*) FILTER (actors = []) AS no_actor,
    count(*) FILTER (director = []) AS no_director,
    count(*) FILTER (lang = ['English']) AS english_only,
    coalesce(any_value(b.sold), 0)::BIGINT AS tickets
FROM located_requests r
LEFT JOIN top_genres g ON g.user_location IS NOT DISTINCT FROM r.user_location
LEFT JOIN bought b ON b.user_location IS NOT DISTINCT FROM r.user_location
GROUP BY r.user_location
