WITH labelled AS (
    SELECT DISTINCT id, value FROM ${child_labels} WHERE value IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY value) AS uses FROM labelled
)
SELECT a.value AS label_a, b.value AS label_b, count(*) AS issues_both,
       a.uses AS issues_a, b.uses AS issues_b,
       count(*) * (SELECT count(DISTINCT id) FROM labelled) / (a.uses * b.uses) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.value < b.value
GROUP BY a.value, b.value, a.uses, b.uses
HAVING count(*) >= 2
