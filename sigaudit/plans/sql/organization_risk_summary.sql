-- Per organization of the scored log: rows, mean final risk, critical count, last signing.
SELECT organization, count(*) AS n, avg(final_risk) AS mean_risk,
       count(*) FILTER (WHERE urgency = 'CRITICAL') AS critical,
       max(signing_time) AS last_signing
FROM ({forensic_log}) AS log
GROUP BY organization
