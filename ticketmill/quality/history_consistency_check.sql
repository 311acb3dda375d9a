WITH changes AS (
    SELECT *, step > 1 AND oldvalue IS DISTINCT FROM
                           lag(newvalue) OVER (PARTITION BY id, field ORDER BY step) AS is_break
    FROM ${field_changes}
)
SELECT id, field, count(*) AS changes, count(*) FILTER (is_break) AS breaks,
       last(newvalue ORDER BY step) AS logged_value, present AS present_value
FROM changes JOIN ${field_ends} USING (id, field)
GROUP BY id, field, present
HAVING breaks > 0 OR logged_value IS DISTINCT FROM present
