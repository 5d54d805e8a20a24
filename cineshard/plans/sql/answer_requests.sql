WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS request FROM request_items),
found AS (
    SELECT request, count(*) AS found
    FROM numbered r, base_rows b
    WHERE (r.from_year IS NULL OR b.release_year >= r.from_year)
      AND (r.genres = [] OR list_has_any(r.genres, b.genres))
      AND (r.actors = [] OR list_has_any(r.actors, b.actors))
      AND (r.director = [] OR list_has_any(r.director, b.directors))
      AND (r.cities = [] OR list_has_any(r.cities, b.cities))
      AND (r.lang = [] OR list_has_any(r.lang, b.spoken_languages))
      AND (r.country = [] OR list_has_any(r.country, b.production_countries))
      AND (r.production_company = [] OR list_has_any(r.production_company, b.production_companies))
    GROUP BY request
)
SELECT user_id, count(*) AS requests, count(*) - count(f.found) AS unanswered,
       coalesce(sum(f.found), 0)::BIGINT AS matches
FROM numbered LEFT JOIN found f USING (request)
GROUP BY user_id
