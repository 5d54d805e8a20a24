WITH ids AS (
    SELECT 'users' AS source, user_id AS id FROM users
    UNION ALL SELECT 'queries', user_id FROM queries
    UNION ALL SELECT 'buyers', user_id FROM tickets
    UNION ALL SELECT 'sold', movie_id FROM tickets
    UNION ALL SELECT 'movies', movie_id FROM movies
    UNION ALL SELECT 'credits', id FROM credits
),
parents AS (SELECT source, id, count(*) AS partners FROM ids GROUP BY source, id)
SELECT
    link,
    count(c.source) AS child_rows,
    count(c.source) FILTER (c.id IS NULL) AS null_key_rows,
    count(c.id) FILTER (partners IS NULL) AS orphan_rows,
    count(*) FILTER (partners > 1) AS multiplied_rows,
    coalesce(sum(partners), 0)::BIGINT AS joined_rows
FROM (VALUES
    ('queries_users', 'queries', 'users'), ('tickets_users', 'buyers', 'users'),
    ('tickets_movies', 'sold', 'movies'), ('credits_movies', 'credits', 'movies'),
    ('movies_credits', 'movies', 'credits')
) AS l(link, child, parent)
LEFT JOIN ids c ON c.source = l.child
LEFT JOIN parents p ON p.source = l.parent AND p.id = c.id
GROUP BY link
