-- Distinct downloaded file names per provider from the deduplicated crawl log.
SELECT psre_name, count(DISTINCT file_name) AS n_files
FROM ({read_crawl_log}) AS log
WHERE status = 'SUCCESS' AND psre_name IS NOT NULL
GROUP BY 1
