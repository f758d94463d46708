-- Per issuer of the scored log: rows, mean final risk, critical and untrusted counts.
SELECT issuer, count(*) AS n, avg(final_risk) AS mean_risk,
       count(*) FILTER (WHERE urgency = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE status = 'UNTRUSTED') AS untrusted
FROM ({forensic_log}) AS log
GROUP BY issuer
