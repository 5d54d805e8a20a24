WITH asked AS (
    SELECT 'actor' AS credit_role, unnest(list_distinct(actors)) AS name, user_id FROM request_items
    UNION ALL
    SELECT 'director', unnest(list_distinct(director)), user_id FROM request_items
),
credited AS (
    SELECT 'actor' AS credit_role, unnest(actors) AS name FROM credit_items
    UNION ALL
    SELECT 'director', unnest(directors) FROM credit_items
)
SELECT credit_role, name, count(*) AS requests, count(DISTINCT user_id) AS users
FROM asked ANTI JOIN credited USING (credit_role, name)
GROUP BY credit_role, name
