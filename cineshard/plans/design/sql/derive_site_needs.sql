SELECT
    site,
    count(user_id) AS requests,
    min(from_year) AS earliest_year,
    list_sort(list_intersect(
        coalesce(flatten(list(r.cities)), []),
        ['Tiberias', 'Haifa', 'Tel Aviv', 'Jerusalem', 'Eilat']
    )) AS asked_cities,
    count(*) FILTER (len(actors) > 0) AS actor_requests,
    count(*) FILTER (len(director) > 0) AS director_requests,
    25 * actor_requests > requests AS needs_actors,
    25 * director_requests > requests AS needs_director
FROM site_rules LEFT JOIN site_requests r USING (site)
GROUP BY site
