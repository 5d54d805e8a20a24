WITH refreshed AS (SELECT * EXCLUDE (updated) FROM fragment_versions WHERE updated),
differing AS (
    (FROM fragment_rows EXCEPT ALL FROM refreshed)
    UNION
    (FROM refreshed EXCEPT ALL FROM fragment_rows)
),
counts AS (
    SELECT site, fragment, movie_id, count(*) FILTER (NOT updated) AS old_rows,
           count(*) FILTER (updated) AS new_rows
    FROM fragment_versions SEMI JOIN differing USING (site, fragment, movie_id)
    GROUP BY site, fragment, movie_id
)
SELECT
    site, fragment, movie_id,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END
        AS change_type,
    old_rows, new_rows
FROM counts
