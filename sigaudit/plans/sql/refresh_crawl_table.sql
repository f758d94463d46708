-- The refreshed cleaned crawl table: every crawl log line in warehouse form.
{clean_crawl_log}
