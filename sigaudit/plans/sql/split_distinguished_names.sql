-- Issuer DN parts by the file rule (last key wins, any case) and the gateway rule (first exact key).
WITH p AS (
  SELECT issuer_key, full_distinguished_name AS d,
         list_filter(list_transform(string_split(coalesce(full_distinguished_name, ''), ','),
                                    lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: contains(x, '=')) AS parts
  FROM dim_issuer),
k AS (
  SELECT *,
    list_filter(parts, lambda x: upper(regexp_replace(split_part(x, '=', 1), '^\s+|\s+$', '', 'g')) = 'CN') AS cn,
    list_filter(parts, lambda x: upper(regexp_replace(split_part(x, '=', 1), '^\s+|\s+$', '', 'g')) = 'O') AS o,
    list_filter(parts, lambda x: upper(regexp_replace(split_part(x, '=', 1), '^\s+|\s+$', '', 'g')) = 'C') AS c
  FROM p)
SELECT issuer_key,
  CASE WHEN len(cn) > 0 THEN regexp_replace(substr(cn[-1], strpos(cn[-1], '=') + 1), '^\s+|\s+$', '', 'g') ELSE 'Unknown' END AS cn_file,
  CASE WHEN len(o) > 0 THEN regexp_replace(substr(o[-1], strpos(o[-1], '=') + 1), '^\s+|\s+$', '', 'g') ELSE 'Personal' END AS o_file,
  CASE WHEN len(c) > 0 THEN regexp_replace(substr(c[-1], strpos(c[-1], '=') + 1), '^\s+|\s+$', '', 'g') ELSE 'ID' END AS c_file,
  CASE WHEN regexp_matches(d, '(?:^|,)\s*CN=([^,]+)') THEN regexp_replace(regexp_extract(d, '(?:^|,)\s*CN=([^,]+)', 1), '^\s+|\s+$', '', 'g') ELSE 'Unknown' END AS cn_gateway,
  CASE WHEN regexp_matches(d, '(?:^|,)\s*O=([^,]+)') THEN regexp_replace(regexp_extract(d, '(?:^|,)\s*O=([^,]+)', 1), '^\s+|\s+$', '', 'g') ELSE 'Unknown' END AS o_gateway,
  CASE WHEN regexp_matches(d, '(?:^|,)\s*C=([^,]+)') THEN regexp_replace(regexp_extract(d, '(?:^|,)\s*C=([^,]+)', 1), '^\s+|\s+$', '', 'g') ELSE 'Unknown' END AS c_gateway
FROM k
