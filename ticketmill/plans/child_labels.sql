SELECT issue AS id,
       (row_number() OVER (PARTITION BY issue ORDER BY labeltext NULLS FIRST) - 1)::INT AS list_idx,
       labeltext AS value
FROM issue_label
WHERE issue IN (SELECT id FROM ${exported_issues})
