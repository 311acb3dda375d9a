SELECT issues.id, project_code,
       max(numbervalue) FILTER (cfname = 'Story Points' AND isfinite(numbervalue)) AS story_points,
       min(datevalue) FILTER (cfname = 'Go Live') AS go_live,
       min(customvalue) FILTER (cfname = 'Severity') AS severity,
       list(DISTINCT customvalue ORDER BY customvalue)
           FILTER (cfname = 'Team' AND customvalue IS NOT NULL) AS teams,
       list(DISTINCT customvalue ORDER BY customvalue)
           FILTER (cfname = 'Environment' AND customvalue IS NOT NULL) AS environments
FROM ${exported_issues} issues
LEFT JOIN customfieldvalue ON issue = issues.id
LEFT JOIN customfield ON customfield.id = customfieldvalue.customfield
LEFT JOIN customfieldoption ON customfieldoption.id::VARCHAR = stringvalue
GROUP BY ALL
