-- DuckDB prints the shortest digits too, but keeps ".0" and starts using an exponent at 1e16.
WITH printed AS (
    SELECT *,
           CASE WHEN isnan(numbervalue) THEN 'NaN'
                WHEN isinf(numbervalue) THEN replace(numbervalue::VARCHAR, 'inf', 'Infinity')
                WHEN abs(numbervalue) >= 1e15 AND abs(numbervalue) < 1e16 THEN rtrim(rtrim(
                    regexp_replace(replace(numbervalue::VARCHAR, '.', ''), '([0-9])', '\1.'),
                    '0'), '.') || 'e+15'
                ELSE regexp_replace(numbervalue::VARCHAR, '[.]0$', '') END AS number_text
    FROM customfieldvalue
    WHERE issue IN (SELECT id FROM ${exported_issues})
),
elements (id, field, option, value) AS (
    SELECT issue, cfname,
           (SELECT customvalue FROM customfieldoption o WHERE o.id::VARCHAR = stringvalue),
           coalesce(stringvalue, number_text, textvalue, datevalue::VARCHAR)
    FROM printed JOIN customfield ON customfield.id = printed.customfield
)
SELECT id, (row_number() OVER in_list - 1)::INT AS list_idx, * EXCLUDE (id)
FROM elements
WINDOW in_list AS (
    PARTITION BY id ORDER BY field NULLS FIRST, option NULLS FIRST, value NULLS FIRST
)
