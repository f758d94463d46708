-- Verdict per successful crawl log line against the file listing.
WITH log AS (SELECT *, row_number() OVER () AS line FROM crawl_log),
held AS (SELECT DISTINCT file_name AS held FROM staging_manifest WHERE NOT is_dir),
s AS (SELECT line, psre_name, file_name, regexp_replace(file_name, '^\s+|\s+$', '', 'g') AS n
      FROM log WHERE status = 'SUCCESS' AND file_name IS NOT NULL)
SELECT CAST(line AS BIGINT) AS line, psre_name, file_name,
       CASE WHEN n = '' OR lower(n) = 'nan' OR n = 'None' THEN 'LOG_CORRUPTION'
            WHEN held IS NOT NULL THEN 'VALIDATED' ELSE 'FILE_MISSING' END AS verdict
FROM s LEFT JOIN held ON held.held = s.n
