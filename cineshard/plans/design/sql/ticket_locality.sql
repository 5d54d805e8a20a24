SELECT
    site,
    count(user_id) AS purchases,
    coalesce(sum(number_of_tickets) FILTER (list_contains(held_at, site)), 0)::BIGINT
        AS local_tickets,
    coalesce(sum(number_of_tickets) FILTER (NOT list_contains(held_at, site)), 0)::BIGINT
        AS remote_tickets,
    coalesce(sum(number_of_tickets) FILTER (held_at IS NULL), 0)::BIGINT AS unstored_tickets
FROM site_rules
LEFT JOIN site_tickets USING (site)
LEFT JOIN (SELECT movie_id, list(site) AS held_at FROM stored_rows GROUP BY movie_id)
    USING (movie_id)
GROUP BY site
