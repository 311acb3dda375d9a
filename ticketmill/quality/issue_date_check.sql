WITH activity AS (
    SELECT issue.*, time
    FROM (SELECT issueid, created AS time FROM issue_action
          UNION ALL SELECT issueid, created FROM changegroup)
    JOIN issue ON id = issueid
),
breaches (id, rule) AS (
    SELECT id, 'no_created' FROM issue WHERE created IS NULL
    UNION ALL SELECT id, 'updated_before_created' FROM issue WHERE updated < created
    UNION ALL SELECT id, 'resolved_before_created' FROM issue WHERE resolutiondate < created
    UNION ALL SELECT id, 'resolution_mismatch' FROM issue
              WHERE (resolution IS NULL) = (resolutiondate IS NOT NULL)
    UNION ALL SELECT id, 'activity_before_created' FROM activity WHERE time < created
    UNION ALL SELECT id, 'activity_after_updated' FROM activity WHERE time > updated
)
SELECT id, rule, count(*) AS offending_rows FROM breaches GROUP BY ALL
