-- The five issuer names with most verifications in the first quarter of 2024.
WITH a AS (
  SELECT i.common_name, count(*) AS total
  FROM fact_verifications f JOIN dim_issuer i ON i.issuer_key = f.issuer_key
  WHERE CAST(f.signing_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  GROUP BY i.common_name),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total DESC, common_name ASC NULLS FIRST) AS INTEGER) AS rank FROM a)
SELECT common_name, total, rank FROM r WHERE rank <= 5
