WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ${issues_parent_table})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(cells.column_name) AS row_count,
       count(cells.column_name) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, count(DISTINCT cell) AS distinct_count
FROM (SELECT column_name FROM (DESCRIBE FROM ${issues_parent_table}))
LEFT JOIN cells USING (column_name)
GROUP BY column_name
