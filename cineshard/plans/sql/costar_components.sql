WITH RECURSIVE roles AS (
    SELECT DISTINCT movie_id, unnest(actors) AS actor FROM credit_items WHERE movie_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.actor, b.actor AS costar FROM roles a JOIN roles b USING (movie_id)
),
-- Only an actor without a smaller co-star can be the smallest of a component.
reached AS (
    SELECT actor, actor AS origin FROM links GROUP BY actor HAVING actor = min(costar)
    UNION
    SELECT costar, origin FROM reached JOIN links USING (actor) WHERE costar > origin
)
SELECT actor, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY actor
