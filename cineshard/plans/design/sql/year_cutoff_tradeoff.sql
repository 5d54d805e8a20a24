WITH shown AS (
    SELECT s.site, b.release_year
    FROM base_rows b JOIN site_rules s ON list_has_any(b.cities, s.cities)
)
SELECT
    site,
    cutoff,
    (SELECT count(*) FROM shown s WHERE s.site = c.site AND release_year >= cutoff) AS stored_rows,
    (SELECT count(*) FROM site_requests r WHERE r.site = c.site AND from_year >= cutoff)
        AS covered_requests,
    location_requests AS requests
FROM (SELECT DISTINCT site, from_year AS cutoff, location_requests FROM site_requests) c
WHERE cutoff IS NOT NULL
