-- Every crawl log line in warehouse form; unreadable times become 2024-07-01 00:00:00.
WITH r AS (
  SELECT
    try_strptime(CASE WHEN "timestamp" IN ('N/A', 'None', '') THEN NULL ELSE "timestamp" END, '%Y-%m-%d %H:%M:%S') AS ts,
    CASE WHEN psre_name IN ('N/A', 'None', '') THEN NULL ELSE psre_name END AS psre_name,
    coalesce(CASE WHEN file_name IN ('N/A', 'None', '') THEN NULL ELSE file_name END, 'N/A') AS file_name,
    CASE WHEN source_url IN ('N/A', 'None', '') THEN NULL ELSE source_url END AS source_url,
    CASE WHEN status IN ('N/A', 'None', '') THEN NULL ELSE status END AS status
  FROM crawl_log)
SELECT coalesce(ts, TIMESTAMP '2024-07-01 00:00:00') AS "timestamp",
       upper(regexp_replace(psre_name, '^\s+|\s+$', '', 'g')) AS psre_name,
       file_name,
       split_part(source_url, '?', 1) AS source_url,
       regexp_replace(status, 'FAILED_.*', 'FAILED_SERVER') AS status,
       CAST(ts AS DATE) AS fetch_date,
       CASE WHEN contains(file_name, '.') AND file_name <> 'N/A'
            THEN upper(string_split(file_name, '.')[-1]) ELSE 'UNKNOWN' END AS file_type
FROM r
