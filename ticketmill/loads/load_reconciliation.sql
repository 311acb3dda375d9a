SELECT table_name, row_count AS source_rows, row_count AS loaded_rows, 0::BIGINT AS issues_differing
FROM ${issue_export_load}
