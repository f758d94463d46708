-- The five smallest non-NULL issuer names.
WITH r AS (SELECT common_name, CAST(row_number() OVER (ORDER BY common_name COLLATE "C") AS INTEGER) AS rank
           FROM dim_issuer WHERE common_name IS NOT NULL)
SELECT common_name, rank FROM r WHERE rank <= 5
