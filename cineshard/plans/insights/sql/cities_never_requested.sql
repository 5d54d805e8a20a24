SELECT
    user_location,
    asked,
    list_filter(
        ['Eilat', 'Haifa', 'Jerusalem', 'Tel Aviv', 'Tiberias'],
        lambda city: NOT list_contains(asked, city)
    ) AS never_asked
FROM (
    SELECT user_location, list_sort(list_distinct(flatten(list(cities)))) AS asked
    FROM located_requests
    GROUP BY user_location
)
