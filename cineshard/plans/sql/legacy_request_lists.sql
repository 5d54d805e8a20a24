SELECT
    user_id,
    string_split(genres, ',') AS genres,
    string_split(lang, ',') AS lang,
    string_split(actors, ',') AS actors,
    string_split(director, ',') AS director,
    string_split(replace(cities, 'TelAviv', 'Tel Aviv'), ',') AS cities,
    string_split(country, ',') AS country,
    CASE WHEN regexp_full_match(split_part(from_realese_date, ',', 1), '[0-9]{1,9}')
         THEN [split_part(from_realese_date, ',', 1)::INTEGER] END AS from_realese_date,
    string_split(production_company, ',') AS production_company
FROM (
    SELECT user_id, coalesce(translate(COLUMNS(* EXCLUDE (user_id))[2:-2], ' ''', ''), '-')
    FROM queries
)
