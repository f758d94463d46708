-- Facts whose signing date lies in the first quarter of 2024, both ends included.
SELECT verification_id, doc_id, signing_time, is_trusted
FROM fact_verifications
WHERE CAST(signing_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
