-- The crawl log after appending every classified download attempt to an empty log.
WITH c AS ({classify_fetches})
SELECT strftime(f.fetched_at, '%Y-%m-%d %H:%M:%S') AS "timestamp", c.psre_name, c.file_name,
       c.url AS source_url, c.status
FROM c JOIN fetch_responses f ON f.seq = c.seq
