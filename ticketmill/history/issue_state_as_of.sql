WITH last_changes AS (
    SELECT * FROM ${field_changes}
    WHERE time <= TIMESTAMP '2024-01-01'
    QUALIFY step = max(step) OVER (PARTITION BY id, field)
),
field_values AS (
    SELECT id, field, if(step IS NULL, initial, newvalue) AS value
    FROM ${field_ends} LEFT JOIN last_changes USING (id, field)
),
states AS (
    SELECT id, project_code,
           max(value) FILTER (field = 'status') AS status_id,
           max(value) FILTER (field = 'assignee') AS assignee_key,
           max(value) FILTER (field = 'priority') AS priority_id,
           max(value) FILTER (field = 'resolution') AS resolution_id
    FROM ${exported_issues} JOIN field_values USING (id)
    WHERE created <= TIMESTAMP '2024-01-01'
    GROUP BY ALL
)
SELECT states.*, pname AS status_tache, lower_user_name AS responsable
FROM states
LEFT JOIN issue_constant ON kind = 'issuestatus' AND issue_constant.id = status_id
LEFT JOIN app_user ON user_key = assignee_key
