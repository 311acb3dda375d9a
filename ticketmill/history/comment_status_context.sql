SELECT comments.id AS comment_id, issueid AS issue_id,
       if(step IS NULL, initial, newvalue) AS status_id, time AS status_since
FROM issue_action comments
JOIN ${field_ends} ends ON ends.id = issueid AND ends.field = 'status'
LEFT JOIN (SELECT * FROM ${field_changes} WHERE field = 'status') changes
    ON changes.id = issueid AND time <= comments.created
WHERE comments.created IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY comments.id ORDER BY step DESC) = 1
