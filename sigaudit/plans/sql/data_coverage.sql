-- First and last signing date and the month-range label.
WITH a AS (SELECT min(CAST(signing_time AS DATE)) AS first_date, max(CAST(signing_time AS DATE)) AS last_date
           FROM fact_verifications)
SELECT first_date, last_date,
       CASE WHEN first_date IS NULL THEN 'Data n/a'
            ELSE strftime(first_date, '%b %Y') || ' - ' || strftime(last_date, '%b %Y') END AS label
FROM a
