-- Where a custom field of one issue holds the id of another.
SELECT DISTINCT cfname AS field, owner.id, target.id AS target
FROM customfieldvalue
JOIN customfield ON customfield.id = customfieldvalue.customfield
JOIN issue owner ON owner.id = customfieldvalue.issue
JOIN issue target ON target.id::VARCHAR = stringvalue
WHERE owner.id <> target.id
