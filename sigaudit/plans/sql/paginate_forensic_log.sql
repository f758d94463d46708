-- Page 2 of the scored log at 25 rows a page, clamped to the last page.
WITH log AS ({forensic_log}),
n AS (SELECT greatest(CAST(ceil(count(*) / 25.0) AS INTEGER), 1) AS pages FROM log),
p AS (SELECT least(greatest(2, 1), pages) AS page, pages FROM n)
SELECT verification_id, rank, CAST(p.page AS INTEGER) AS page_number, CAST(p.pages AS INTEGER) AS page_count
FROM log, p
WHERE rank > (p.page - 1) * 25 AND rank <= p.page * 25
