-- Number of organizations at churn risk at seven days before 2024-07-01 00:00 WIB.
SELECT count(*) AS at_risk FROM (
  SELECT c.corpo_name
  FROM fact_verifications f JOIN dim_corporate c ON c.corpo_key = f.corpo_key
  GROUP BY c.corpo_name
  HAVING max(f.signing_time) < TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 7 DAY)
