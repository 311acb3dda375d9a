SELECT 'tracker_' || lower(pkey) AS dataset, names.table_name,
       ifnull(sum(row_count), 0)::BIGINT AS row_count
FROM (SELECT pkey, unnest((SELECT list(table_name) FROM ${table_names})) AS table_name
      FROM project) names
LEFT JOIN ${table_rows} found ON (project_code, found.table_name) = (pkey, names.table_name)
GROUP BY ALL
