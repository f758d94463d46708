-- The crawl log with missing-value tokens as NULL, typed timestamps and duplicate lines removed.
SELECT DISTINCT
  try_strptime(CASE WHEN "timestamp" IN ('N/A', 'None', '') THEN NULL ELSE "timestamp" END, '%Y-%m-%d %H:%M:%S') AS "timestamp",
  CASE WHEN psre_name IN ('N/A', 'None', '') THEN NULL ELSE psre_name END AS psre_name,
  CASE WHEN file_name IN ('N/A', 'None', '') THEN NULL ELSE file_name END AS file_name,
  CASE WHEN source_url IN ('N/A', 'None', '') THEN NULL ELSE source_url END AS source_url,
  CASE WHEN status IN ('N/A', 'None', '') THEN NULL ELSE status END AS status
FROM crawl_log
