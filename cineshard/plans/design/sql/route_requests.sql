SELECT *, count(*) AS requests,
       NOT (year_gap OR city_gap OR actor_gap OR director_gap) AS served_locally
FROM (
    SELECT
        site,
        coalesce(from_year < min_year, true) AS year_gap,
        r.cities = [] OR NOT list_has_all(s.cities, r.cities) AS city_gap,
        len(actors) > 0 AND NOT keeps_actors AS actor_gap,
        len(director) > 0 AND NOT keeps_director AND NOT director_table AS director_gap
    FROM site_requests r JOIN site_rules s USING (site)
)
GROUP BY site, year_gap, city_gap, actor_gap, director_gap
