-- Successful downloads per day and provider from the deduplicated crawl log.
SELECT CAST("timestamp" AS DATE) AS day, psre_name, count(*) AS n
FROM ({read_crawl_log}) AS log
WHERE status = 'SUCCESS' AND "timestamp" IS NOT NULL AND psre_name IS NOT NULL
GROUP BY 1, 2
