SELECT * FROM ${issues_parent_table} JOIN ${issue_lists} USING (id)
