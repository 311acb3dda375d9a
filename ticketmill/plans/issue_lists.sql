-- The four lists of every exported issue.
SELECT id, etiquettes, commentaires, custom_fields, changelog
FROM ${exported_issues}
LEFT JOIN (
    SELECT id, list(value ORDER BY list_idx) AS etiquettes FROM ${child_labels} GROUP BY id
) USING (id)
LEFT JOIN (
    SELECT id, list(struct_pack(create_date, update_date, auteur, description) ORDER BY list_idx)
               AS commentaires
    FROM ${child_comments} GROUP BY id
) USING (id)
LEFT JOIN (
    SELECT id, list(struct_pack(field, option, value) ORDER BY list_idx) AS custom_fields
    FROM ${child_custom_fields} GROUP BY id
) USING (id)
LEFT JOIN (
    SELECT id, list(struct_pack(date, auteur, field, oldvalue, oldstring, newvalue, newstring)
                    ORDER BY list_idx) AS changelog
    FROM ${child_changelog} GROUP BY id
) USING (id)
