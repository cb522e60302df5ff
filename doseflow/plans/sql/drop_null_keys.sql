-- with project_rename
SELECT * FROM project_rename WHERE id IS NOT NULL
