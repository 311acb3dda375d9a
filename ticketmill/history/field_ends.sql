-- For each issue and tracked field, the value that it started with and the one that it has now.
SELECT fields.*, if(step IS NULL, present, oldvalue) AS initial
FROM (
    SELECT id, created, unnest(['status', 'assignee', 'priority', 'resolution']) AS field,
           unnest([issuestatus, assignee, priority, resolution]) AS present
    FROM issue
) fields
LEFT JOIN (SELECT * FROM ${field_changes} WHERE step = 1) USING (id, field)
