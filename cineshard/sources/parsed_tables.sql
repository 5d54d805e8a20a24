-- The raw tables with their cells parsed, in DuckDB SQL. Every sql/NAME.sql can use these.
WITH
credits AS (
    SELECT id, cast_list, crew_list FROM credits_1
    UNION ALL
    SELECT id, cast_list, crew_list FROM credits_2
),
winning_updates AS (
    SELECT * FROM movie_updates
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, update_id DESC) = 1
),
updated_movies AS (
    SELECT * FROM movies ANTI JOIN winning_updates USING (movie_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at, is_delete) FROM winning_updates WHERE NOT is_delete
),

-- Every different cell is cut into tokens. It is readable if the kinds of its tokens spell a list
-- or records: s for a string, i for an integer, n for None and ? for anything out of place.
cell_texts AS NOT MATERIALIZED (
    SELECT 'list' AS kind, unnest([genres, lang, actors, director, cities, country,
                                   from_realese_date, production_company]) AS cell
    FROM queries
    UNION
    SELECT 'list', cities FROM (FROM movies UNION ALL BY NAME FROM movie_updates)
    UNION
    SELECT 'records', unnest([genres, production_companies, production_countries, spoken_languages])
    FROM (FROM movies UNION ALL BY NAME FROM movie_updates)
    UNION
    SELECT 'records', unnest([cast_list, crew_list, replace(cast_list, 'None', $$'None'$$),
                              replace(crew_list, 'None', $$'None'$$)])
    FROM credits
),
cell_tokens AS NOT MATERIALIZED (
    SELECT kind, cell, regexp_extract_all(
        cell, $$(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|-?[0-9]+|None|[^ \t\r\n]$$) AS tokens
    FROM cell_texts
),
cell_forms AS NOT MATERIALIZED (
    SELECT
        kind,
        cell,
        array_to_string(list_transform(tokens, lambda t: CASE
            WHEN t IN ('[', ']', '{', '}', ',', ':') THEN t
            WHEN t = 'None' THEN 'n'
            WHEN regexp_full_match(t, '-?(0|[1-9][0-9]*)') THEN 'i'
            WHEN regexp_full_match(
                t, $$['"]([^\\\x00-\x1f]|\\["'\\/bfnrt]|\\u[0-9a-fA-F]{4})*['"]$$) THEN 's'
            ELSE '?' END), '') AS form,
        array_to_string(list_transform(tokens, lambda t: CASE
            WHEN t = 'None' THEN 'null'
            WHEN t[1] IN ($$'$$, '"') THEN '"' || array_to_string(list_transform(
                regexp_extract_all(t[2:-2], '(?s)\\.|"|[^\\"]+'),
                lambda piece: CASE piece WHEN $$\'$$ THEN $$'$$ WHEN '"' THEN '\"' ELSE piece END
            ), '') || '"'
            ELSE t END), '') AS document
    FROM cell_tokens
),
list_cells AS (
    SELECT cell, list_filter(
        json_extract_string(if(readable, document, NULL), '$[*]'), lambda x: x NOT IN ('', '-')
    ) AS items
    FROM (SELECT *, regexp_full_match(form, '\[([si](,[si])*)?\]') AS readable FROM cell_forms)
    WHERE kind = 'list' AND readable
),
record_documents AS (
    SELECT cell, contains(form, 'n') AS has_none,
           json_extract(if(readable, document, NULL), '$[*]') AS records
    FROM (
        SELECT *, regexp_full_match(
            regexp_replace(form, '\{(s:[sin](,s:[sin])*)?\}', 'r', 'g'), '\[(r(,r)*)?\]'
        ) AS readable
        FROM cell_forms
    )
    WHERE kind = 'records' AND readable
),
record_cells AS (
    SELECT
        *,
        list_transform(records, lambda r: (r ->> 'name')) AS names,
        list_transform(
            list_filter(records, lambda r: (r ->> 'job') = 'Director'), lambda r: (r ->> 'name')
        ) AS director_names,
        list_filter(names, lambda x: x NOT IN ('', '-')) AS items,
        list_filter(director_names, lambda x: x NOT IN ('', '-')) AS directors
    FROM record_documents
),

-- The clean tables, with placeholders.
clean_queries AS (
    SELECT
        q.user_id,
        coalesce(g.items, ['-']) AS genres,
        coalesce(l.items, ['-']) AS lang,
        coalesce(a.items, ['-']) AS actors,
        coalesce(d.items, ['-']) AS director,
        coalesce(c.items, ['-']) AS cities,
        coalesce(n.items, ['-']) AS country,
        if(regexp_full_match(y.items[1], '[0-9]{4}'), y.items[1], NULL)::INTEGER AS from_year,
        coalesce(p.items, ['-']) AS production_company
    FROM queries q
    LEFT JOIN list_cells g ON g.cell = q.genres
    LEFT JOIN list_cells l ON l.cell = q.lang
    LEFT JOIN list_cells a ON a.cell = q.actors
    LEFT JOIN list_cells d ON d.cell = q.director
    LEFT JOIN list_cells c ON c.cell = q.cities
    LEFT JOIN list_cells n ON n.cell = q.country
    LEFT JOIN list_cells y ON y.cell = q.from_realese_date
    LEFT JOIN list_cells p ON p.cell = q.production_company
),
clean_credits AS (
    SELECT c.id, coalesce(a.items, ['-']) AS actors, coalesce(d.directors, ['-']) AS directors
    FROM credits c
    LEFT JOIN record_cells a ON a.cell = c.cast_list
    LEFT JOIN record_cells d ON d.cell = c.crew_list
),
clean_movie_versions AS (
    SELECT
        m.updated,
        m.movie_id,
        if(len(g.items) > 0, g.items, ['-']) AS genres,
        coalesce(nullif(m.overview, ''), 'Empty') AS overview,
        if(len(p.items) > 0, p.items, ['-']) AS production_companies,
        if(len(n.items) > 0, n.items, ['-']) AS production_countries,
        coalesce(nullif(regexp_extract(
            if(contains(m.release_date, '-'), left(m.release_date, 4), right(m.release_date, 4)),
            '[0-9]{4}'), '')::INTEGER, 2030) AS release_year,
        if(regexp_full_match(m.revenue, '[0-9]{1,18}'), m.revenue, NULL)::BIGINT AS revenue,
        if(len(l.items) > 0, l.items, ['-']) AS spoken_languages,
        coalesce(nullif(m.tagline, ''), 'Empty') AS tagline,
        coalesce(nullif(m.title, ''), 'Empty') AS title,
        coalesce(c.items, []) AS cities
    FROM (
        SELECT false AS updated, * FROM movies
        UNION ALL BY NAME
        SELECT true AS updated, * FROM updated_movies
    ) m
    LEFT JOIN record_cells g ON g.cell = m.genres
    LEFT JOIN record_cells p ON p.cell = m.production_companies
    LEFT JOIN record_cells n ON n.cell = m.production_countries
    LEFT JOIN record_cells l ON l.cell = m.spoken_languages
    LEFT JOIN list_cells c ON c.cell = m.cities
),
clean_movies AS (SELECT * EXCLUDE (updated) FROM clean_movie_versions WHERE NOT updated),

-- The same with only items in their lists.
request_items AS (
    SELECT user_id, from_year,
           list_filter(COLUMNS(* EXCLUDE (user_id, from_year)), lambda x: x != '-')
    FROM clean_queries
),
credit_items AS (
    SELECT id AS movie_id, list_filter(COLUMNS(* EXCLUDE (id)), lambda x: x != '-')
    FROM clean_credits
),
movie_items AS (
    SELECT movie_id, release_year,
           list_filter(COLUMNS('genres|production_|languages|cities'), lambda x: x != '-')
    FROM clean_movies
),

-- Requests and purchases with their users' locations and home sites.
cinema_cities AS (SELECT unnest(['Tiberias', 'Haifa', 'Tel Aviv', 'Jerusalem', 'Eilat']) AS city),
known_locations AS (
    SELECT unnest(['Kibuts Gesher', 'Haifa', 'Tel Aviv', 'Jerusalem', 'Eilat']) AS user_location
),
located_requests AS (
    SELECT *, count(*) OVER (PARTITION BY user_location) AS location_requests
    FROM request_items JOIN users USING (user_id)
),
located_tickets AS (SELECT * FROM tickets JOIN users USING (user_id)),
site_requests AS (
    SELECT s.site, r.* FROM located_requests r JOIN site_rules s ON home_location = user_location
),
site_tickets AS (
    SELECT s.site, t.* FROM located_tickets t JOIN site_rules s ON home_location = user_location
),

-- Base rows, those that each site stores, and the rows of the fragment files.
base_rows AS (SELECT * FROM movie_items JOIN credit_items USING (movie_id)),
stored_rows AS (
    SELECT s.site, b.*
    FROM base_rows b
    JOIN site_rules s ON b.release_year >= s.min_year AND list_has_any(b.cities, s.cities)
),
typed_fragment_versions AS (
    SELECT
        m.updated, s.site, if(list_contains(m.spoken_languages, 'English'), 2, 1) AS fragment,
        m.movie_id, m.release_year AS release_date, m.genres, m.production_companies,
        m.production_countries, m.spoken_languages, m.cities,
        if(s.keeps_actors, c.actors, NULL) AS actors,
        if(s.keeps_director, c.directors, NULL) AS director
    FROM clean_movie_versions m
    JOIN clean_credits c ON c.id = m.movie_id
    JOIN site_rules s ON m.release_year >= s.min_year AND list_has_any(m.cities, s.cities)
    UNION ALL BY NAME
    SELECT m.updated, s.site, 3 AS fragment, m.movie_id, c.directors AS director
    FROM clean_movie_versions m
    JOIN clean_credits c ON c.id = m.movie_id
    JOIN site_rules s ON m.release_year >= s.min_year AND s.director_table
),
fragment_versions AS (
    SELECT
        updated, site, fragment, movie_id, release_date,
        '[' || array_to_string(list_transform(
            COLUMNS(* EXCLUDE (updated, site, fragment, movie_id, release_date)),
            lambda x: if(
                contains(x, '''') AND NOT contains(x, '"'),
                '"' || replace(x, '\', '\\') || '"',
                '''' || regexp_replace(x, '([\\''])', '\\\1', 'g') || '''')
        ), ', ') || ']'
    FROM typed_fragment_versions
),
fragment_rows AS (SELECT * EXCLUDE (updated) FROM fragment_versions WHERE NOT updated),

-- Each message of the tills' feed once, with the fields of its line.
feed_fields AS (
    SELECT *, list_transform(
        if(len(regexp_extract_all(csv_line, '"')) % 2 = 0,
           regexp_extract_all(csv_line || ',', '((?:[^,"]|"[^"]*")*),', 1), NULL),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
    ) AS fields,
    list_transform(fields, lambda f: if(regexp_full_match(f, '-?[0-9]+'), f, NULL)) AS digits
    FROM (SELECT DISTINCT * FROM ticket_feed)
),
feed_messages AS (
    SELECT
        message_id, sold_at, csv_line,
        TRY_CAST(digits[1] AS BIGINT) AS user_id,
        TRY_CAST(digits[2] AS BIGINT) AS movie_id,
        TRY_CAST(digits[3] AS INTEGER) AS number_of_tickets,
        fields[4] AS city,
        TRY_CAST(digits[5] AS BIGINT) AS cinema_id,
        len(fields) IS DISTINCT FROM 5
            OR list_count([fields[1], fields[2], fields[3], fields[5]])
               > list_count([user_id, movie_id, number_of_tickets, cinema_id]) AS malformed
    FROM feed_fields
)
