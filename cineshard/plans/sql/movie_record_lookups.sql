WITH cells AS (
    SELECT
        unnest(['genres', 'production_companies', 'production_countries', 'spoken_languages'])
            AS source_column,
        unnest(['id', 'id', 'iso_3166_1', 'iso_639_1']) AS code_key,
        unnest([genres, production_companies, production_countries, spoken_languages]) AS cell
    FROM movies
)
SELECT source_column, r ->> code_key AS code, r ->> 'name' AS name, count(*) AS records
FROM (SELECT source_column, code_key, unnest(records) AS r FROM cells JOIN record_cells USING (cell))
GROUP BY ALL
