SELECT
    CASE WHEN release_year >= 2010 THEN 'from_2010'
         WHEN release_year >= 1990 THEN '1990_to_2009'
         ELSE 'before_1990' END AS year_band,
    list_contains(spoken_languages, 'English') AS english,
    array_to_string(list_filter(['Eilat', 'Haifa', 'Jerusalem', 'Tel Aviv', 'Tiberias'],
                                lambda city: list_contains(cities, city)), ',') AS shown_in,
    count(*) AS movie_rows,
    coalesce(sum(sold), 0)::BIGINT AS tickets
FROM movie_items
LEFT JOIN (SELECT movie_id, sum(number_of_tickets) AS sold FROM tickets GROUP BY movie_id)
    USING (movie_id)
GROUP BY year_band, english, shown_in
