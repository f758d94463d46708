-- Facts signed in the first quarter of 2024 with issuer, company and integrity evidence.
SELECT f.verification_id, f.doc_id, f.is_trusted, i.common_name AS issuer, f.ltv_status,
       c.corpo_name AS organization, g.reason, f.signing_time, f.is_expired,
       coalesce(f.validity_days, 0) AS validity_days
FROM fact_verifications f
JOIN dim_integrity g ON g.integrity_key = f.integrity_key
JOIN dim_issuer i ON i.issuer_key = f.issuer_key
JOIN dim_corporate c ON c.corpo_key = f.corpo_key
WHERE CAST(f.signing_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
