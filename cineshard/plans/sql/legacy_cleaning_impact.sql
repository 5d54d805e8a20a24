WITH list_texts AS (
    SELECT *, translate(cell[2:-2], $$ '$$, '') AS squeezed
    FROM (
        SELECT 'queries' AS table_name, column_name, cell
        FROM queries UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
            genres, lang, actors, director, cities, country, production_company))
        UNION ALL
        SELECT 'movies', 'cities', cities FROM movies
    )
),
both_ways AS (
    SELECT table_name, column_name, items AS new_items,
           [if(column_name = 'cities', replace(squeezed, 'TelAviv', 'Tel Aviv'), squeezed)] AS texts
    FROM list_texts LEFT JOIN list_cells USING (cell)
    UNION ALL
    SELECT 'movies', column_name, items, if(has_none, NULL, names)
    FROM (
        FROM movies UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
            genres, production_companies, production_countries, spoken_languages))
    ) LEFT JOIN record_cells USING (cell)
    UNION ALL
    SELECT 'credits', column_name, if(column_name = 'actors', n.items, n.directors),
           if(column_name = 'actors', o.names, o.director_names)
    FROM (
        FROM (SELECT cast_list AS actors, crew_list AS directors FROM credits)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (actors, directors))
    ) c
    LEFT JOIN record_cells n ON n.cell = c.cell
    LEFT JOIN record_cells o ON o.cell = replace(c.cell, 'None', $$'None'$$)
),
compared AS (
    SELECT table_name, column_name, coalesce(new_items, []) AS new, list_filter(
        string_split(coalesce(array_to_string(texts, ','), ''), ','),
        lambda piece: piece NOT IN ('', '-', '[]')
    ) AS old
    FROM both_ways
),
list_columns AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('credits', ['actors', 'directors']),
        ('queries', ['genres', 'lang', 'actors', 'director', 'cities', 'country',
                     'production_company']),
        ('movies', ['genres', 'production_companies', 'production_countries', 'spoken_languages',
                    'cities'])
    ) AS c(table_name, names)
)
SELECT table_name, column_name, count(new) AS cells,
       count(*) FILTER (old != new) AS differing_cells,
       count(*) FILTER (len(old) != len(new)) AS resized_cells
FROM list_columns LEFT JOIN compared USING (table_name, column_name)
GROUP BY table_name, column_name
