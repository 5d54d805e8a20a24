WITH cells AS (
    SELECT 'movies' AS table_name, column_name, cell
    FROM movies UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        genres, production_companies, production_countries, spoken_languages, cities))
    UNION ALL
    SELECT 'credits', column_name, cell
    FROM credits UNPIVOT INCLUDE NULLS (cell FOR column_name IN (cast_list, crew_list))
    UNION ALL
    SELECT 'queries', column_name, cell
    FROM queries UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        genres, lang, actors, director, cities, country, from_realese_date, production_company))
),
cell_columns AS (
    SELECT table_name, form, unnest(names) AS column_name
    FROM (VALUES
        ('movies', 'records',
         ['genres', 'production_companies', 'production_countries', 'spoken_languages']),
        ('movies', 'list', ['cities']),
        ('credits', 'records', ['cast_list', 'crew_list']),
        ('queries', 'list', ['genres', 'lang', 'actors', 'director', 'cities', 'country',
                             'from_realese_date', 'production_company'])
    ) AS c(table_name, form, names)
),
readable AS (
    SELECT 'list' AS form, cell, items FROM list_cells
    UNION ALL
    SELECT 'records', cell, items FROM record_cells
)
SELECT
    k.table_name,
    k.column_name,
    count(c.column_name) FILTER (c.cell IS NULL) AS null_cells,
    count(c.cell) FILTER (r.cell IS NULL) AS unreadable_cells,
    count(*) FILTER (len(r.items) = 0) AS empty_cells,
    count(*) FILTER (len(r.items) > 0) AS filled_cells
FROM cell_columns k
LEFT JOIN cells c ON c.table_name = k.table_name AND c.column_name = k.column_name
LEFT JOIN readable r ON r.form = k.form AND r.cell = c.cell
GROUP BY k.table_name, k.column_name
