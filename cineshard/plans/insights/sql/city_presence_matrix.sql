SELECT
    user_location,
    bool_or(list_contains(cities, 'Tiberias'))::INTEGER AS tiberias,
    bool_or(list_contains(cities, 'Haifa'))::INTEGER AS haifa,
    bool_or(list_contains(cities, 'Tel Aviv'))::INTEGER AS tel_aviv,
    bool_or(list_contains(cities, 'Jerusalem'))::INTEGER AS jerusalem,
    bool_or(list_contains(cities, 'Eilat'))::INTEGER AS eilat
FROM located_requests
GROUP BY user_location
