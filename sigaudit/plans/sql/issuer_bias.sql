-- Trusted and untrusted counts per issuer name in the first quarter of 2024.
WITH a AS (
  SELECT i.common_name, count(*) FILTER (WHERE f.is_trusted = 1) AS trusted,
         count(*) FILTER (WHERE f.is_trusted = 0) AS untrusted, count(*) AS total
  FROM fact_verifications f JOIN dim_issuer i ON i.issuer_key = f.issuer_key
  WHERE CAST(f.signing_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  GROUP BY i.common_name)
SELECT common_name, trusted, untrusted, total, untrusted * 1.0 / total AS untrusted_share,
       CAST(row_number() OVER (ORDER BY untrusted * 1.0 / total DESC, common_name ASC NULLS FIRST) AS INTEGER) AS rank
FROM a
