-- Count per integrity status type in the first quarter of 2024, with totals in both vocabularies.
WITH t AS (
  SELECT g.status_type, count(*) AS n
  FROM fact_verifications f JOIN dim_integrity g ON g.integrity_key = f.integrity_key
  WHERE CAST(f.signing_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  GROUP BY g.status_type),
s AS (
  SELECT sum(n) AS all_total,
         coalesce(sum(n) FILTER (WHERE lower(trim(status_type)) IN ('valid_ideal', 'trusted')), 0) AS valid_total,
         coalesce(sum(n) FILTER (WHERE lower(trim(status_type)) IN ('untrusted', 'not trusted')), 0) AS untrusted_total
  FROM t)
SELECT t.status_type, CAST(t.n AS BIGINT) AS n, CAST(s.all_total AS BIGINT) AS all_total,
       CAST(s.valid_total AS BIGINT) AS valid_total, CAST(s.untrusted_total AS BIGINT) AS untrusted_total,
       CAST(floor(s.valid_total * 100.0 / s.all_total) AS BIGINT) AS trusted_pct
FROM t, s
