WITH words AS (
    SELECT id, issueid, created,
           unnest(regexp_split_to_array(actionbody, '[^A-Za-z0-9_-]+')) AS word
    FROM issue_action
    WHERE issueid IN (SELECT id FROM issue)
)
SELECT issueid AS from_id, targets.id AS to_id, word AS to_key, count(*) AS mentions,
       count(DISTINCT words.id) AS comments, min(words.created) AS first_mentioned
FROM words JOIN ${exported_issues} targets ON word = project_code || '-' || issuenum
WHERE targets.id <> issueid
GROUP BY ALL
