-- Percentages are rounded half up in whole numbers, where no tie can be missed.
SELECT whole AS movies, without_english,
       (20000 * without_english + whole) // nullif(2 * whole, 0) / 100 AS without_english_pct
FROM (
    SELECT count(*) AS whole,
           count(*) FILTER (NOT list_contains(spoken_languages, 'English')) AS without_english
    FROM movie_items
)
