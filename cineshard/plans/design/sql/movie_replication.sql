SELECT
    movie_id,
    coalesce(held_at, []) AS sites,
    coalesce(len(held_at), 0)::INTEGER AS copies,
    CASE
        WHEN held_at IS NOT NULL THEN NULL
        WHEN NOT EXISTS (SELECT 1 FROM credits WHERE id = movie_id) THEN 'no_credits'
        WHEN latest_year < (SELECT min(min_year) FROM site_rules) THEN 'too_old'
        ELSE 'not_shown'
    END AS reason
FROM (SELECT movie_id, max(release_year) AS latest_year FROM movie_items GROUP BY movie_id)
LEFT JOIN (
    SELECT movie_id, list_sort(list(DISTINCT site)) AS held_at FROM stored_rows GROUP BY movie_id
) USING (movie_id)
WHERE movie_id IS NOT NULL
