WITH RECURSIVE edges AS (
    SELECT unnest([id, target]) AS one, unnest([target, id]) AS other
    FROM ${field_links}
    WHERE field = 'Duplicate Of'
),
reachable (id, member) AS (
    SELECT one, one FROM edges
    UNION
    SELECT id, other FROM reachable JOIN edges ON one = member
)
SELECT reachable.id, min(member) AS group_id, count(*) AS group_size,
       sum(ifnull(votes, 0))::BIGINT AS group_votes
FROM reachable JOIN issue ON issue.id = member
GROUP BY reachable.id
