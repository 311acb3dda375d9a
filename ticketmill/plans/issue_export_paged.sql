WITH sizes AS (
              SELECT 1 AS list, id, list_idx, 24 + strlen(concat(value, '')) AS size
              FROM ${child_labels}
    UNION ALL SELECT 2, id, list_idx, 48 + strlen(concat(auteur, description))
              FROM ${child_comments}
    UNION ALL SELECT 3, id, list_idx, 40 + strlen(concat(field, option, value))
              FROM ${child_custom_fields}
    UNION ALL SELECT 4, id, list_idx,
                     72 + strlen(concat(auteur, field, oldvalue, oldstring, newvalue, newstring))
              FROM ${child_changelog}
),
parts AS (
    SELECT *, (sum(size) OVER (PARTITION BY list, id, list_idx // 200 ORDER BY list_idx) - size)
              // 1048576 AS part
    FROM sizes
),
pages AS (
    SELECT list, id, list_idx,
           min(list_idx) OVER (PARTITION BY list, id, list_idx // 200, part) AS list_offset
    FROM parts
)
SELECT *
FROM (SELECT id, 0 AS list_offset, * EXCLUDE (id) FROM ${issues_parent_table})
FULL JOIN (
    SELECT id, list_offset, list(value ORDER BY list_idx) AS etiquettes
    FROM ${child_labels} JOIN pages USING (id, list_idx) WHERE list = 1 GROUP BY ALL
) USING (id, list_offset)
FULL JOIN (
    SELECT id, list_offset,
           list(struct_pack(create_date, update_date, auteur, description) ORDER BY list_idx)
               AS commentaires
    FROM ${child_comments} JOIN pages USING (id, list_idx) WHERE list = 2 GROUP BY ALL
) USING (id, list_offset)
FULL JOIN (
    SELECT id, list_offset,
           list(struct_pack(field, option, value) ORDER BY list_idx) AS custom_fields
    FROM ${child_custom_fields} JOIN pages USING (id, list_idx) WHERE list = 3 GROUP BY ALL
) USING (id, list_offset)
FULL JOIN (
    SELECT id, list_offset,
           list(struct_pack(date, auteur, field, oldvalue, oldstring, newvalue, newstring)
                ORDER BY list_idx) AS changelog
    FROM ${child_changelog} JOIN pages USING (id, list_idx) WHERE list = 4 GROUP BY ALL
) USING (id, list_offset)
