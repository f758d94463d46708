-- One URL per provider from the stored pages, the last page winning.
SELECT psre_name, arg_max(base_url, page_id) AS url FROM stored_pages GROUP BY psre_name
