-- Simple additive weighting per detail row of the first quarter of 2024.
WITH d AS (
  SELECT f.verification_id, f.is_trusted, f.is_expired, coalesce(f.validity_days, 0) AS days
  FROM fact_verifications f
  JOIN dim_integrity g ON g.integrity_key = f.integrity_key
  JOIN dim_issuer i ON i.issuer_key = f.issuer_key
  JOIN dim_corporate c ON c.corpo_key = f.corpo_key
  WHERE CAST(f.signing_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31')
SELECT verification_id,
       0.5 * (CASE WHEN is_trusted = 0 THEN 1.0 ELSE 0.0 END)
     + 0.3 * (CASE WHEN is_expired = 1 THEN 1.0 ELSE 0.0 END)
     + 0.2 * ((365.0 - least(days, 365)) / 365.0) AS risk_saw
FROM d
