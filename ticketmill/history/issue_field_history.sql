SELECT *, lead(valid_from) OVER (PARTITION BY id, field ORDER BY version) AS valid_to
FROM (
    SELECT id, field, 0 AS version, initial AS value, created AS valid_from FROM ${field_ends}
    UNION ALL
    SELECT id, field, step::INT, newvalue, time FROM ${field_changes}
)
