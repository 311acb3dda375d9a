WITH named AS (
    SELECT issue AS id, cfname, stringvalue, numbervalue
    FROM customfieldvalue JOIN customfield ON customfield.id = customfieldvalue.customfield
),
moves AS (
    SELECT issueid AS id, oldstring, newstring
    FROM changeitem JOIN changegroup ON changegroup.id = groupid
    WHERE field = 'Sprint' AND oldstring IS DISTINCT FROM newstring
),
ties AS (
          SELECT id, stringvalue AS sprint, 'belongs' AS tie FROM named WHERE cfname = 'Sprint'
    UNION SELECT id, newstring, 'entered' FROM moves
    UNION SELECT id, oldstring, 'left' FROM moves
    UNION SELECT id, oldstring, 'carried' FROM moves WHERE newstring <> ''
),
estimates AS (
    SELECT id, max(numbervalue) AS estimate
    FROM named WHERE cfname = 'Story Points' AND isfinite(numbervalue) GROUP BY id
)
SELECT project_code, sprint,
       count(*) FILTER (tie = 'belongs') AS issues,
       count(resolution) FILTER (tie = 'belongs') AS resolved_issues,
       ifnull(sum(estimate) FILTER (tie = 'belongs'), 0) AS points,
       ifnull(sum(estimate) FILTER (tie = 'belongs' AND resolution IS NOT NULL), 0)
           AS resolved_points,
       count(*) FILTER (tie = 'entered') AS moved_in,
       count(*) FILTER (tie = 'left') AS moved_out,
       count(*) FILTER (tie = 'carried') AS carried_over
FROM ties JOIN ${exported_issues} USING (id) LEFT JOIN estimates USING (id)
WHERE sprint <> ''
GROUP BY ALL
