-- Issuer bias as one row per issuer and status.
WITH a AS (
  SELECT i.common_name, count(*) FILTER (WHERE f.is_trusted = 1) AS trusted,
         count(*) FILTER (WHERE f.is_trusted = 0) AS untrusted
  FROM fact_verifications f JOIN dim_issuer i ON i.issuer_key = f.issuer_key
  WHERE CAST(f.signing_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  GROUP BY i.common_name)
SELECT common_name AS vendor, 'Trusted' AS status, trusted AS count FROM a
UNION ALL
SELECT common_name AS vendor, 'Untrusted' AS status, untrusted AS count FROM a
