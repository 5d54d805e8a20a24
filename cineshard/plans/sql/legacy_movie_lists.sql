WITH understood AS (
    SELECT cell, string_split(coalesce(list_aggregate(names, 'string_agg', ','), ''), ',') AS pieces
    FROM record_cells
    WHERE cell != '[]' AND NOT has_none
)
SELECT
    m.movie_id,
    coalesce(g.pieces, ['-']) AS genres,
    coalesce(p.pieces, ['-']) AS production_companies,
    coalesce(n.pieces, ['-']) AS production_countries,
    coalesce(l.pieces, ['-']) AS spoken_languages,
    string_split(
        coalesce(replace(translate(m.cities[2:-2], ' ''', ''), 'TelAviv', 'Tel Aviv'), '[]'), ','
    ) AS cities
FROM movies m
LEFT JOIN understood g ON g.cell = m.genres
LEFT JOIN understood p ON p.cell = m.production_companies
LEFT JOIN understood n ON n.cell = m.production_countries
LEFT JOIN understood l ON l.cell = m.spoken_languages
