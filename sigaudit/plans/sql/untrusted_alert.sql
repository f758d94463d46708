-- Untrusted count and share for the first quarter of 2024; alert above 10.
WITH a AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE is_trusted = 0) AS untrusted
  FROM fact_verifications
  WHERE CAST(signing_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31')
SELECT CAST(untrusted AS BIGINT) AS untrusted,
       CASE WHEN total = 0 THEN 0.0 ELSE untrusted * 100.0 / total END AS untrusted_pct,
       untrusted > 10 AS alert
FROM a
