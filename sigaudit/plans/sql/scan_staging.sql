-- Admitted top-level staging files with their kind.
WITH f AS (
  SELECT path, modification_time, length, string_split(path, '/')[-1] AS file_name,
         CASE WHEN contains(path, '/staging/') THEN string_split(path, '/staging/')[-1] ELSE '' END AS rel
  FROM staged_files)
SELECT path, file_name,
       CASE WHEN contains(file_name, '.') AND lower(string_split(file_name, '.')[-1]) = 'json' THEN 'json'
            WHEN contains(file_name, '.') AND lower(string_split(file_name, '.')[-1]) = 'pdf' THEN 'pdf'
            ELSE 'reject' END AS kind,
       modification_time, length
FROM f
WHERE NOT contains(rel, '/') AND NOT starts_with(file_name, '~$') AND NOT starts_with(file_name, '.')
  AND NOT suffix(lower(file_name), '.tmp')
