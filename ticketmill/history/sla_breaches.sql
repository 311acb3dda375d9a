WITH issues AS (
    SELECT id, project_code, issuestatus, created,
           least(resolutiondate, TIMESTAMP '2025-01-01') AS stop
    FROM ${exported_issues} WHERE created < TIMESTAMP '2025-01-01'
),
stays AS (
    SELECT id, value, greatest(created, if(version > 0, valid_from, NULL)) AS since,
           least(stop, valid_to) AS until
    FROM issues JOIN ${issue_field_history} USING (id)
    WHERE field = 'status'
),
days AS (
    SELECT *, unnest(generate_series(date_trunc('day', since), until, INTERVAL 1 DAY)) AS midnight
    FROM stays
),
shifts AS (
    SELECT id, value IS NOT DISTINCT FROM '10002' AS is_paused,
           greatest(since, midnight + INTERVAL 9 HOUR) AS begins,
           epoch_us(least(until, midnight + INTERVAL 17 HOUR)) - epoch_us(begins) AS micros
    FROM days
    WHERE isodow(midnight) <= 5 AND micros > 0
),
clocked AS (
    SELECT *, 40 * 3600000000 + micros
              - sum(micros) FILTER (NOT is_paused) OVER (PARTITION BY id ORDER BY begins)
              AS remaining
    FROM shifts
)
SELECT id, project_code,
       ifnull(sum(micros) FILTER (NOT is_paused), 0)::BIGINT AS running_micros,
       ifnull(sum(micros) FILTER (is_paused), 0)::BIGINT AS paused_micros,
       min(begins + to_microseconds(remaining::BIGINT))
           FILTER (NOT is_paused AND remaining BETWEEN 1 AND micros) AS breached_at
FROM issues LEFT JOIN clocked USING (id)
GROUP BY ALL
