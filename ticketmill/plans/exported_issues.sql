-- The issues whose project exists.
SELECT issue.*, project.pname AS project_name, project.pkey AS project_code
FROM issue JOIN project ON project.id = issue.project
