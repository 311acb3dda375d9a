WITH comments AS (
    SELECT issueid AS id, created AS create_date, sha256('share-1:' || author) AS auteur
    FROM issue_action
),
changes AS (
    SELECT issueid AS id, created AS date, sha256('share-1:' || author) AS auteur, field,
           if(field = 'assignee', sha256('share-1:' || oldvalue), oldvalue) AS oldvalue,
           if(field = 'assignee', sha256('share-1:' || newvalue), newvalue) AS newvalue
    FROM changeitem JOIN changegroup ON changegroup.id = groupid
    WHERE field IN ('status', 'assignee', 'priority', 'resolution')
)
SELECT id, project_code, created AS create_date, resolutiondate AS resolution_date,
       sha256('share-1:' || creator) AS createur, sha256('share-1:' || reporter) AS rapporteur,
       sha256('share-1:' || assignee) AS responsable, commentaires, changelog
FROM ${exported_issues}
LEFT JOIN (
    SELECT id, list(struct_pack(create_date, auteur)
                    ORDER BY create_date NULLS FIRST, auteur NULLS FIRST) AS commentaires
    FROM comments GROUP BY id
) USING (id)
LEFT JOIN (
    SELECT id, list(struct_pack(date, auteur, field, oldvalue, newvalue)
                    ORDER BY date NULLS FIRST, auteur NULLS FIRST, field, oldvalue NULLS FIRST,
                             newvalue NULLS FIRST) AS changelog
    FROM changes GROUP BY id
) USING (id)
WHERE securitylevel IS NULL
