WITH edits AS (
    SELECT issueid, id AS group_id,
           row_number() OVER (PARTITION BY issueid ORDER BY created NULLS FIRST, id) - 1 AS place
    FROM changegroup
    WHERE issueid IN (SELECT id FROM issue)
)
SELECT issueid AS id, place::INT AS change_idx,
       (row_number() OVER (PARTITION BY group_id ORDER BY field NULLS FIRST) - 1)::INT AS field_idx,
       group_id, field,
       to_json(list(newvalue ORDER BY newvalue NULLS FIRST))::VARCHAR AS new_values
FROM edits JOIN changeitem ON groupid = group_id
GROUP BY issueid, place, group_id, field
