SELECT site, able_sites, count(*) AS requests
FROM (
    SELECT site, array(
        SELECT s.site FROM site_rules s
        WHERE r.from_year >= s.min_year
          AND r.cities != [] AND list_has_all(s.cities, r.cities)
          AND (r.actors = [] OR s.keeps_actors)
          AND (r.director = [] OR s.keeps_director OR s.director_table)
        ORDER BY s.site
    ) AS able_sites
    FROM site_requests r
)
WHERE NOT list_contains(able_sites, site)
GROUP BY site, able_sites
