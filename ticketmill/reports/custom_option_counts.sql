SELECT project_code, customfield.id AS field_id, customfieldoption.id AS option_id,
       cfname AS field, customvalue AS option, count(DISTINCT issue) AS issues,
       count(DISTINCT issue) FILTER (resolution IS NULL) AS open_issues
FROM customfieldvalue
JOIN ${exported_issues} exported ON exported.id = issue
JOIN customfield ON customfield.id = customfieldvalue.customfield
JOIN customfieldoption ON customfieldoption.id::VARCHAR = stringvalue
GROUP BY ALL
