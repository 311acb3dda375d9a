WITH stays AS (
    SELECT id, project_code,
           if(step = 1, oldvalue, lag(newvalue) OVER in_order) AS status_id,
           (epoch_us(time) - epoch_us(if(step = 1, created, lag(time) OVER in_order))) / 3.6e9
               AS length
    FROM ${field_changes} JOIN ${exported_issues} USING (id)
    WHERE field = 'status'
    WINDOW in_order AS (PARTITION BY id ORDER BY step)
)
SELECT project_code, status_id, pname AS status_tache, count(*) AS stays,
       count(DISTINCT stays.id) AS issues, avg(length) AS mean_hours, max(length) AS max_hours
FROM stays LEFT JOIN issue_constant ON kind = 'issuestatus' AND issue_constant.id = status_id
WHERE status_id IS NOT NULL AND length >= 0
GROUP BY ALL
