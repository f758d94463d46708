-- Attempts, downloads and held files per provider and day, over the log and all new fetches.
WITH lines AS (
  SELECT "timestamp", psre_name, file_name, source_url, status FROM crawl_log
  UNION ALL ({append_crawl_log})),
log AS (
  SELECT DISTINCT
    try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS ts,
    CASE WHEN psre_name IN ('N/A', 'None', '') THEN NULL ELSE psre_name END AS psre_name,
    CASE WHEN file_name IN ('N/A', 'None', '') THEN NULL ELSE file_name END AS file_name,
    CASE WHEN source_url IN ('N/A', 'None', '') THEN NULL ELSE source_url END AS source_url,
    CASE WHEN status IN ('N/A', 'None', '') THEN NULL ELSE status END AS status
  FROM lines)
SELECT upper(regexp_replace(psre_name, '^\s+|\s+$', '', 'g')) AS psre_name, CAST(ts AS DATE) AS fetch_date,
       count(*) AS attempts,
       count(*) FILTER (status = 'SUCCESS') AS harvested,
       count(*) FILTER (status = 'SUCCESS_CACHED') AS cached,
       count(*) FILTER (status = 'SUCCESS' AND regexp_replace(file_name, '^\s+|\s+$', '', 'g')
                        IN (SELECT file_name FROM staging_manifest WHERE NOT is_dir AND file_name IS NOT NULL)) AS held
FROM log GROUP BY ALL
