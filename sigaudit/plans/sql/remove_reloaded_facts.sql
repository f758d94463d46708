-- The first load of every fact, with the number of its loads.
SELECT verification_id, integrity_key, copies
FROM (SELECT verification_id, integrity_key, count(*) OVER same AS copies,
             row_number() OVER (same ORDER BY ingested_at, verification_id, integrity_key) AS load
      FROM fact_verifications
      WINDOW same AS (PARTITION BY grain, doc_id, signer_key, issuer_key, signing_time, arrival.source_id, arrival.pos))
WHERE load = 1
