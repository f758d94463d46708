-- Organizations last seen more than 7 days before 2024-07-01 00:00 WIB.
SELECT c.corpo_name AS organization, max(f.signing_time) AS last_seen, 'AT RISK' AS status
FROM fact_verifications f JOIN dim_corporate c ON c.corpo_key = f.corpo_key
GROUP BY c.corpo_name
HAVING max(f.signing_time) < TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 7 DAY
