-- Percentages are rounded half up in whole numbers, where no tie can be missed.
SELECT
    len(lang)::INTEGER AS language_count,
    count(*) AS requests,
    (20000 * requests + whole) // nullif(2 * whole, 0) / 100 AS pct
FROM (SELECT lang, count(*) OVER () AS whole FROM request_items)
GROUP BY language_count, whole
