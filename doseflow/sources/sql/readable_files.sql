-- The snapshot files that are a complete JSON array of objects, with their elements.
WITH parsed AS (
    SELECT file_id, CASE WHEN json_valid(file_text) THEN file_text END AS document
    FROM snapshot_files
)
SELECT file_id, json_extract(document, '$[*]') AS elements
FROM parsed
WHERE json_type(document) = 'ARRAY'
  AND len([1 FOR t IN json_type(document, '$[*]') IF t <> 'OBJECT']) = 0
