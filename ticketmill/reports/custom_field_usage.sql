WITH used AS (
    SELECT customfield AS field_id, issue, project,
           list_position([stringvalue IS NULL, numbervalue IS NULL, textvalue IS NULL,
                          datevalue IS NULL, false], false) AS first_filled,
           stringvalue IN (SELECT id::VARCHAR FROM customfieldoption) AS is_option
    FROM customfieldvalue JOIN ${exported_issues} ON id = issue
)
SELECT id AS field_id, cfname AS field, count(issue) AS value_rows,
       count(DISTINCT issue) AS issues, count(DISTINCT project) AS projects,
       count(*) FILTER (first_filled = 1) AS from_string,
       count(*) FILTER (first_filled = 2) AS from_number,
       count(*) FILTER (first_filled = 3) AS from_text,
       count(*) FILTER (first_filled = 4) AS from_date,
       count(*) FILTER (first_filled = 5) AS all_null,
       count(*) FILTER (is_option) AS option_matches
FROM customfield LEFT JOIN used ON used.field_id = id
GROUP BY id, cfname
