-- Count per trust flag with its verdict label.
WITH a AS (SELECT is_trusted, count(*) AS n FROM fact_verifications GROUP BY is_trusted)
SELECT is_trusted, n,
       CASE WHEN is_trusted = 1 THEN 'TRUSTED DOCK' ELSE 'UNTRUSTED / FRAUD ATTEMPT' END AS label,
       CAST(row_number() OVER (ORDER BY n DESC, is_trusted ASC NULLS LAST) AS INTEGER) AS rank
FROM a
