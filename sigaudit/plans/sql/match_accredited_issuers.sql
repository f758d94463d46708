-- Issuers whose upper-cased DN contains the name of an active whitelisted provider.
WITH names AS (SELECT DISTINCT upper(psre_name) AS name FROM provider_whitelist
               WHERE is_active = 1 AND length(psre_name) > 0),
hits AS (SELECT i.issuer_key, list_sort(list_distinct(list(n.name))) AS matched
         FROM dim_issuer i JOIN names n ON contains(upper(i.full_distinguished_name), n.name)
         GROUP BY i.issuer_key)
SELECT i.issuer_key, CAST(hits.matched IS NOT NULL AS INTEGER) AS accredited,
       coalesce(hits.matched, CAST([] AS VARCHAR[])) AS matched
FROM dim_issuer i LEFT JOIN hits ON hits.issuer_key = i.issuer_key
