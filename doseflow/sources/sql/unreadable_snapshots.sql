-- with readable_files
SELECT file_id,
       CASE regexp_extract(coalesce(file_text, ''), '\S')
           WHEN '' THEN 'no_text' WHEN '[' THEN 'broken_array' ELSE 'not_an_array'
       END AS problem
FROM snapshot_files ANTI JOIN readable_files USING (file_id)
