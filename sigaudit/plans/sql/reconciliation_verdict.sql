-- Whether every successful crawl line is backed by a held file.
WITH r AS ({reconcile_files}),
a AS (SELECT count(*) FILTER (WHERE verdict = 'VALIDATED') AS validated, count(*) AS total FROM r)
SELECT CAST(validated AS BIGINT) AS validated, CAST(total AS BIGINT) AS total,
       CASE WHEN validated = total AND total > 0 THEN 'SECURED'
            WHEN total = 0 THEN 'NOTHING_TO_AUDIT' ELSE 'GHOSTING' END AS verdict
FROM a
