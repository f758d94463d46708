-- Outcome of each recorded download attempt.
WITH s AS (
  SELECT *, regexp_replace(split_part(string_split(url, '/')[-1], '?', 1), '[^\p{L}\p{N}._-]', '', 'g') AS kept
  FROM fetch_responses),
n AS (
  SELECT *, replace(psre_name, ' ', '') || '_' ||
            CASE WHEN kept = '' THEN 'extracted_asset_1711929600.pdf' ELSE kept END AS name,
         contains(lower(coalesce(content_type, '')), 'text/html') AS html
  FROM s),
first_ok AS (
  SELECT name, min(seq) AS first_seq FROM n
  WHERE head_error IS NULL AND NOT html AND get_error IS NULL AND http_status = 200 GROUP BY name),
held AS (SELECT DISTINCT file_name AS held FROM staging_manifest WHERE NOT is_dir),
c AS (
  SELECT n.seq, n.psre_name, n.url, n.name,
         CASE WHEN n.head_error IS NOT NULL THEN 'ERROR_' || n.head_error
              WHEN n.html THEN 'VALIDATION_FAILED_HTML'
              WHEN held.held IS NOT NULL OR f.first_seq < n.seq THEN 'SUCCESS_CACHED'
              WHEN n.get_error IS NOT NULL THEN 'ERROR_' || n.get_error
              WHEN n.http_status = 200 THEN 'SUCCESS'
              ELSE 'FAILED_HTTP_' || CAST(n.http_status AS VARCHAR) END AS status
  FROM n LEFT JOIN first_ok f ON f.name = n.name LEFT JOIN held ON held.held = n.name)
SELECT seq, psre_name, url, status,
       CASE WHEN status IN ('SUCCESS', 'SUCCESS_CACHED') THEN name ELSE 'N/A' END AS file_name
FROM c
