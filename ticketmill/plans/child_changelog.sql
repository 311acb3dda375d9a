WITH elements AS (
    SELECT issueid AS id, created AS date, lower_user_name AS auteur, changeitem.* EXCLUDE (groupid)
    FROM changeitem
    JOIN changegroup ON changegroup.id = groupid
    LEFT JOIN app_user ON user_key = author
    WHERE issueid IN (SELECT id FROM ${exported_issues})
)
SELECT id, (row_number() OVER in_list - 1)::INT AS list_idx, * EXCLUDE (id)
FROM elements
WINDOW in_list AS (
    PARTITION BY id
    ORDER BY date NULLS FIRST, auteur NULLS FIRST, field NULLS FIRST, oldvalue NULLS FIRST,
             oldstring NULLS FIRST, newvalue NULLS FIRST, newstring NULLS FIRST
)
