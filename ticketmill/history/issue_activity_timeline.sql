WITH events (id, rank, event_kind, source_id, event_time, who) AS (
    SELECT id, 1, 'created', id, created, creator FROM issue
    UNION ALL SELECT issueid, 2, 'comment', id, created, author FROM issue_action
    UNION ALL SELECT issueid, 3, 'change', id, created, author FROM changegroup
    UNION ALL SELECT id, 4, 'resolved', id, resolutiondate, NULL FROM issue
)
SELECT id, (row_number() OVER in_order)::INT AS event_no, event_kind, source_id, event_time,
       lower_user_name AS actor,
       epoch_us(event_time) - epoch_us(lag(event_time) OVER in_order) AS gap_micros
FROM events LEFT JOIN app_user ON user_key = who
WHERE event_time IS NOT NULL AND id IN (SELECT id FROM issue)
WINDOW in_order AS (PARTITION BY id ORDER BY event_time, rank, source_id)
