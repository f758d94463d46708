-- Headline trust figures for the first quarter of 2024.
WITH r AS (
  SELECT * FROM fact_verifications
  WHERE CAST(signing_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'),
a AS (
  SELECT count(*) AS total, coalesce(sum(is_trusted), 0) AS trusted,
         count(*) FILTER (WHERE is_trusted = 0) AS untrusted, avg(validity_days) AS d
  FROM r)
SELECT CAST(total AS BIGINT) AS total, CAST(trusted AS BIGINT) AS trusted, CAST(untrusted AS BIGINT) AS untrusted,
       CASE WHEN total = 0 THEN 0.0 ELSE trusted * 100.0 / total END AS trusted_pct,
       CASE WHEN total = 0 THEN 0.0 ELSE untrusted * 100.0 / total END AS untrusted_pct,
       coalesce(CAST(trunc(d) AS BIGINT), 0) AS avg_validity_days
FROM a
