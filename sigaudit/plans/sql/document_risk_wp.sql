-- Weighted product per detail row of the first quarter of 2024, scaled by the range maximum.
WITH d AS (
  SELECT f.verification_id,
         CASE WHEN f.is_trusted = 0 THEN 1.0 ELSE 0.0 END AS u,
         CASE WHEN f.is_expired = 1 THEN 1.0 ELSE 0.0 END AS e,
         (365.0 - least(coalesce(f.validity_days, 0), 365)) / 365.0 AS v
  FROM fact_verifications f
  JOIN dim_integrity g ON g.integrity_key = f.integrity_key
  JOIN dim_issuer i ON i.issuer_key = f.issuer_key
  JOIN dim_corporate c ON c.corpo_key = f.corpo_key
  WHERE CAST(f.signing_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'),
r AS (
  SELECT verification_id,
         pow(greatest(u, 0.001), 0.5) * pow(greatest(e, 0.001), 0.3) * pow(greatest(v, 0.001), 0.2) AS raw_wp
  FROM d)
SELECT verification_id, raw_wp, raw_wp / max(raw_wp) OVER () AS risk_wp FROM r
