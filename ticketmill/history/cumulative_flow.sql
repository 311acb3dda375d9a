WITH snapshots AS (
    SELECT id, project_code, issues.created, initial,
           unnest(generate_series(TIMESTAMP '2021-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH))
               AS moment
    FROM ${exported_issues} issues JOIN ${field_ends} USING (id)
    WHERE field = 'status'
),
states AS (
    SELECT project_code, moment, if(step IS NULL, initial, newvalue) AS status
    FROM snapshots
    LEFT JOIN (SELECT * FROM ${field_changes} WHERE field = 'status') changes
        ON changes.id = snapshots.id AND time <= moment
    WHERE created <= moment
    QUALIFY row_number() OVER (PARTITION BY snapshots.id, moment ORDER BY step DESC) = 1
)
SELECT project_code, moment::DATE AS snapshot_date, ifnull(status, '(none)') AS status_id,
       count(*) AS issues
FROM states
GROUP BY ALL
