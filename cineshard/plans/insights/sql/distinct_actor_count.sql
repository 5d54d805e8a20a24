SELECT count(DISTINCT actor) AS actors
FROM (SELECT unnest(actors) AS actor FROM credit_items)
