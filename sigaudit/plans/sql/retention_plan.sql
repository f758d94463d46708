-- Top-level staging files older than one hour at 2024-04-01 00:00:00 UTC.
SELECT path, modified_at FROM staging_manifest
WHERE regexp_matches(path, '^(file:)?/staging/[^/]+$') AND NOT is_dir
  AND NOT starts_with(file_name, '.') AND NOT contains(file_name, 'gitkeep')
  AND modified_at < TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 3600 SECOND
