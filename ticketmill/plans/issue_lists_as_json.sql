SELECT id,
       to_json(etiquettes)::VARCHAR AS etiquettes,
       to_json([struct_update(c, create_date := replace(c.create_date::VARCHAR, ' ', 'T'),
                                 update_date := replace(c.update_date::VARCHAR, ' ', 'T'))
                FOR c IN commentaires])::VARCHAR AS commentaires,
       to_json(custom_fields)::VARCHAR AS custom_fields,
       to_json([struct_update(c, date := replace(c.date::VARCHAR, ' ', 'T'))
                FOR c IN changelog])::VARCHAR AS changelog
FROM ${issue_lists}
