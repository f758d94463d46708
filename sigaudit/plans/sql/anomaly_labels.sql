-- Anomaly label from reason words per detail row of the first quarter of 2024.
SELECT f.verification_id,
       CASE WHEN contains(g.reason, 'Untrusted') OR contains(g.reason, 'Self-Signed') THEN 'DANGER'
            WHEN contains(g.reason, 'Technical') OR contains(g.reason, 'LTV Not') THEN 'WARNING'
            ELSE 'SAFE' END AS anomaly
FROM fact_verifications f
JOIN dim_integrity g ON g.integrity_key = f.integrity_key
JOIN dim_issuer i ON i.issuer_key = f.issuer_key
JOIN dim_corporate c ON c.corpo_key = f.corpo_key
WHERE CAST(f.signing_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
