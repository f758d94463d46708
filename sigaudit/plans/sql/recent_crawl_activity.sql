-- Deduplicated crawl log lines, newest first.
SELECT "timestamp", psre_name, status, file_name,
       row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, psre_name ASC NULLS FIRST, status ASC NULLS FIRST,
                                   file_name ASC NULLS FIRST, source_url ASC NULLS FIRST) AS rank
FROM ({read_crawl_log}) AS log
