WITH fields AS (
    SELECT unnest(['actors', 'cities', 'country', 'director', 'genres', 'lang',
                   'production_company']) AS name,
           unnest(range(1, 8)) AS number
),
usage AS (
    SELECT user_location,
           list_transform([actors, cities, country, director, genres, lang, production_company],
                          lambda items: len(items) > 0) AS used
    FROM located_requests
)
SELECT user_location, a.name AS field_a, b.name AS field_b,
       count(*) FILTER (used[a.number] AND used[b.number]) AS requests_using, count(*) AS requests
FROM usage, fields a, fields b
WHERE a.name <= b.name
GROUP BY ALL
