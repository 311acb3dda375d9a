SELECT * FROM ${issue_export_all_projects} WHERE project_code = 'CORE'
