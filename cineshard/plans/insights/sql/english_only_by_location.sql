-- Percentages are rounded half up in whole numbers, where no tie can be missed.
SELECT
    user_location,
    count(*) AS requests,
    count(*) FILTER (lang = ['English']) AS english_only,
    (20000 * english_only + requests) // nullif(2 * requests, 0) / 100 AS english_only_pct
FROM located_requests
GROUP BY user_location
