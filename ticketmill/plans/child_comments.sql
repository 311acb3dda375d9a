WITH elements (id, create_date, update_date, auteur, description) AS (
    SELECT issueid, created, updated, lower_user_name, actionbody
    FROM issue_action LEFT JOIN app_user ON user_key = author
    WHERE issueid IN (SELECT id FROM ${exported_issues})
)
SELECT id, (row_number() OVER in_list - 1)::INT AS list_idx, * EXCLUDE (id)
FROM elements
WINDOW in_list AS (
    PARTITION BY id
    ORDER BY create_date NULLS FIRST, update_date NULLS FIRST, auteur NULLS FIRST,
             description NULLS FIRST
)
