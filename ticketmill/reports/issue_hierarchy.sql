-- Walking down from the roots never reaches a circle.
WITH RECURSIVE parents AS (
    SELECT id, min(target) FILTER (field = 'Parent Link') AS parent_id
    FROM issue LEFT JOIN ${field_links} USING (id)
    GROUP BY id
),
trees (id, root_id, depth) AS (
    SELECT id, id, 0 FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT parents.id, root_id, depth + 1 FROM trees JOIN parents ON parent_id = trees.id
)
SELECT *
FROM parents
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS tree_size FROM trees) USING (id)
