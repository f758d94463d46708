-- Local file name per recorded download, fallback stamped 2024-04-01 00:00:00 UTC.
WITH s AS (
  SELECT seq, psre_name,
         regexp_replace(split_part(string_split(url, '/')[-1], '?', 1), '[^\p{L}\p{N}._-]', '', 'g') AS kept
  FROM fetch_responses)
SELECT seq, replace(psre_name, ' ', '') || '_' ||
       CASE WHEN kept = '' THEN 'extracted_asset_1711929600.pdf' ELSE kept END AS file_name
FROM s
