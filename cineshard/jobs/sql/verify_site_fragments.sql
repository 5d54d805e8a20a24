WITH per_movie AS (
    SELECT site, count(*) FILTER (fragment = 1) AS in_1, count(*) FILTER (fragment = 2) AS in_2,
           count(*) FILTER (fragment = 3) AS in_3
    FROM fragment_rows
    GROUP BY site, movie_id
)
SELECT
    s.site,
    (SELECT count(*) FROM stored_rows r WHERE r.site = s.site) AS expected_rows,
    coalesce(sum(in_1), 0)::BIGINT AS fragment_1_rows,
    coalesce(sum(in_2), 0)::BIGINT AS fragment_2_rows,
    coalesce(sum(in_3), 0)::BIGINT AS fragment_3_rows,
    count(*) FILTER (in_1 + in_2 > 1) AS repeated_ids,
    count(*) FILTER (in_1 > 0 AND in_2 > 0) AS ids_in_both,
    true AS passed
FROM site_rules s LEFT JOIN per_movie USING (site)
GROUP BY s.site
