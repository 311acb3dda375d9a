SELECT * FROM ${issue_lists}
