SELECT id, len(commentaires)::INT AS n_comments, commentaires
FROM ${issue_lists}
WHERE commentaires IS NOT NULL
