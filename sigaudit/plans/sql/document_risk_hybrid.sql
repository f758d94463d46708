-- Final document risk and urgency per detail row of the first quarter of 2024.
SELECT verification_id, final_risk, urgency FROM (
WITH d AS (
  SELECT f.verification_id, f.is_trusted, f.is_expired, coalesce(f.validity_days, 0) AS validity_days, g.reason
  FROM fact_verifications f
  JOIN dim_integrity g ON g.integrity_key = f.integrity_key
  JOIN dim_issuer i ON i.issuer_key = f.issuer_key
  JOIN dim_corporate c ON c.corpo_key = f.corpo_key
  WHERE CAST(f.signing_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'),
c AS (
  SELECT *, CASE WHEN is_trusted = 0 THEN 1.0 ELSE 0.0 END AS u,
         CASE WHEN is_expired = 1 THEN 1.0 ELSE 0.0 END AS e,
         (365.0 - least(validity_days, 365)) / 365.0 AS v,
         CASE WHEN contains(reason, 'Untrusted') OR contains(reason, 'Self-Signed') THEN 1.0
              WHEN contains(reason, 'Technical') THEN 0.6 ELSE 0.0 END AS h
  FROM d),
s AS (SELECT *, 0.5 * u + 0.3 * e + 0.2 * v AS risk_saw,
        pow(greatest(u, 0.001), 0.5) * pow(greatest(e, 0.001), 0.3) * pow(greatest(v, 0.001), 0.2) AS raw_wp FROM c),
w AS (SELECT *, raw_wp / max(raw_wp) OVER () AS risk_wp FROM s),
x AS (SELECT *, 0.4 * h + 0.6 * (risk_saw + risk_wp) / 2.0 AS final_risk FROM w)
SELECT verification_id, final_risk,
       CASE WHEN final_risk >= 0.7 THEN 'CRITICAL' WHEN final_risk >= 0.4 THEN 'MODERATE' ELSE 'LOW/SAFE' END AS urgency
FROM x)
