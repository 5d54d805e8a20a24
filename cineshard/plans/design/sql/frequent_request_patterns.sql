WITH baskets AS (
    SELECT site, location_requests, count(*) AS copies, list_sort(list_distinct(
        list_transform(genres, lambda x: 'genres=' || x)
        || list_transform(lang, lambda x: 'lang=' || x)
        || list_transform(cities, lambda x: 'cities=' || x))) AS wishes
    FROM site_requests
    GROUP BY ALL
),
subsets AS (
    SELECT *, list_filter(wishes, lambda x, i: (chosen >> (i - 1)) & 1 = 1) AS subset
    FROM (SELECT *, unnest(range(1, 1 << len(wishes))) AS chosen FROM baskets)
)
SELECT site, array_to_string(subset, '|') AS pattern, len(subset)::INTEGER AS conditions,
       sum(copies)::BIGINT AS requests
FROM subsets
GROUP BY site, subset, location_requests
HAVING 20 * sum(copies) >= location_requests
