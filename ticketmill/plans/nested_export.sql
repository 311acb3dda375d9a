-- The nested export in Spark SQL. To change what is exported, copy this file, edit the copy and
-- pass it as the query file. Keep the column id: the child tables of a load point to it.
--
-- The parameter project_key is bound as a value. The tables of issues and of their child rows
-- have already been cut down to that project. Join users via salted_user and user_salt(key, id),
-- which deal the rows of a very busy account out over many tasks.
--
-- Issues and all their elements meet in one aggregation, so no list is ever joined or broadcast.
-- collect_list skips null values, which is why even a label travels inside a struct.

WITH comments AS (
    SELECT issueid AS id, created AS create_date, updated AS update_date,
           lower_user_name AS auteur, actionbody AS description
    FROM issue_action
    LEFT JOIN salted_user ON user_key = author AND salt = user_salt(author, id)
),

field_values AS (
    SELECT issue AS id, cfname AS field, customvalue AS option,
           coalesce(stringvalue, number_text(numbervalue), textvalue, string(datevalue)) AS value
    FROM customfieldvalue
    JOIN customfield ON customfield.id = customfieldvalue.customfield
    LEFT JOIN customfieldoption ON string(customfieldoption.id) = stringvalue
),

changes AS (
    SELECT issueid AS id, created AS date, lower_user_name AS auteur, changeitem.* EXCEPT (groupid)
    FROM changegroup
    LEFT JOIN salted_user ON user_key = author AND salt = user_salt(author, id)
    JOIN changeitem ON groupid = changegroup.id
),

parents AS (
    SELECT issue.id,
           project.pname AS project,
           pkey AS project_code,
           issuenum AS numero,
           priorities.pname AS type_urgence,
           types.pname AS type_tache,
           types.pstyle AS sous_type_tache,
           summary AS resume,
           statuses.pname AS status_tache,
           creators.lower_user_name AS createur,
           reporters.lower_user_name AS rapporteur,
           assignees.lower_user_name AS responsable,
           resolutions.pname AS resolution,
           levelname AS niveau_securite,
           coalesce(votes, 0) AS nb_votes,
           coalesce(watches, 0) AS nb_observateurs,
           description,
           priority AS priorite,
           created AS create_date,
           updated AS update_date,
           resolutiondate AS resolution_date,
           duedate AS echeance_date
    FROM issue
    JOIN project ON project.id = issue.project AND pkey = :project_key
    LEFT JOIN issue_constant types ON types.kind = 'issuetype' AND types.id = issuetype
    LEFT JOIN issue_constant statuses ON statuses.kind = 'issuestatus' AND statuses.id = issuestatus
    LEFT JOIN issue_constant priorities ON priorities.kind = 'priority' AND priorities.id = priority
    LEFT JOIN issue_constant resolutions
        ON resolutions.kind = 'resolution' AND resolutions.id = issue.resolution
    LEFT JOIN security_level ON security_level.id = securitylevel
    LEFT JOIN salted_user creators
        ON creators.user_key = creator AND creators.salt = user_salt(creator, issue.id)
    LEFT JOIN salted_user reporters
        ON reporters.user_key = reporter AND reporters.salt = user_salt(reporter, issue.id)
    LEFT JOIN salted_user assignees
        ON assignees.user_key = assignee AND assignees.salt = user_salt(assignee, issue.id)
),

parts (id, parent, label, comment, field_value, change) AS (
              SELECT id, struct(*), NULL, NULL, NULL, NULL FROM parents
    UNION ALL SELECT issue, NULL, struct(labeltext), NULL, NULL, NULL FROM issue_label
    UNION ALL SELECT id, NULL, NULL, struct(* EXCEPT (id)), NULL, NULL FROM comments
    UNION ALL SELECT id, NULL, NULL, NULL, struct(* EXCEPT (id)), NULL FROM field_values
    UNION ALL SELECT id, NULL, NULL, NULL, NULL, struct(* EXCEPT (id)) FROM changes
),

gathered AS (
    SELECT collect_list(parent) AS parent,
           if(count(label) > 0, sort_array(collect_list(label)).labeltext, NULL) AS etiquettes,
           if(count(comment) > 0, sort_array(collect_list(comment)), NULL) AS commentaires,
           if(count(field_value) > 0, sort_array(collect_list(field_value)), NULL) AS custom_fields,
           if(count(change) > 0, sort_array(collect_list(change)), NULL) AS changelog
    FROM parts
    GROUP BY id
)

SELECT inline(parent), * EXCEPT (parent) FROM gathered
