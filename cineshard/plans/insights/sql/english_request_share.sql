-- Percentages are rounded half up in whole numbers, where no tie can be missed.
SELECT
    count(*) AS requests,
    count(*) FILTER (lang = ['English']) AS english_only,
    count(*) FILTER (list_contains(lang, 'English')) AS with_english,
    (20000 * english_only + requests) // nullif(2 * requests, 0) / 100 AS english_only_pct,
    (20000 * with_english + requests) // nullif(2 * requests, 0) / 100 AS with_english_pct
FROM request_items
