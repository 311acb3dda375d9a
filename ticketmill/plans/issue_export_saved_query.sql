SELECT id, project_code, numero, resume,
       len(etiquettes)::INT AS n_labels, len(commentaires)::INT AS n_comments,
       len(custom_fields)::INT AS n_fields, len(changelog)::INT AS n_changes
FROM ${issue_export_all_projects}
WHERE project_code IN ('OPS', 'ops', 'OPS'' OR ''a''=''a')
