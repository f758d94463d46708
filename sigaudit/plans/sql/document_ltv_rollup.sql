-- Per accepted gateway request: signature count, self-signed and LTV flags, LTV status and reason.
WITH r AS ({read_gateway_requests}),
s AS (
  SELECT r.request_id, r.n_signatures,
         unnest(json_extract(g.body, '$.verification_result[*]')) AS sig
  FROM r JOIN gateway_requests g ON g.request_id = r.request_id),
f AS (
  SELECT request_id, n_signatures,
         coalesce(json_extract_string(sig, '$.Certificate') = 'Self-Signed', false) AS self_signed,
         coalesce(json_extract_string(sig, '$.LTV'), '') AS ltv
  FROM s),
a AS (
  SELECT request_id, any_value(n_signatures) AS n, bool_or(self_signed) AS any_self,
         bool_or(contains(ltv, 'Not') OR NOT contains(ltv, 'Support') OR self_signed) AS any_issue
  FROM f GROUP BY request_id)
SELECT request_id, n AS n_signatures, any_self AS any_self_signed, any_issue AS any_ltv_issue,
       CASE WHEN any_issue THEN 'LTV Not Supported' ELSE 'Support LTV' END AS ltv_status,
       'Found ' || n || ' signatures. ' ||
       CASE WHEN any_self THEN 'Untrusted Self-Signed Certificate detected.'
            WHEN any_issue THEN 'Technical LTV Issues detected.' ELSE 'All signatures support LTV.' END AS reason
FROM a
