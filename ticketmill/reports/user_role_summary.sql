SELECT user_key, lower_user_name,
       (SELECT count(*) FROM issue WHERE creator = user_key) AS as_creator,
       (SELECT count(*) FROM issue WHERE reporter = user_key) AS as_reporter,
       (SELECT count(*) FROM issue WHERE assignee = user_key) AS as_assignee,
       (SELECT count(*) FROM issue_action WHERE author = user_key) AS comments,
       (SELECT count(*) FROM changegroup WHERE author = user_key) AS edits,
       greatest((SELECT max(created) FROM issue WHERE creator = user_key),
                (SELECT max(created) FROM issue_action WHERE author = user_key),
                (SELECT max(created) FROM changegroup WHERE author = user_key)) AS last_active
FROM app_user
