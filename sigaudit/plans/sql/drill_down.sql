-- Untrusted rows of the scored log whose document ID or issuer contains "ca", ignoring case.
SELECT verification_id, final_risk, status, issuer
FROM ({forensic_log}) AS log
WHERE upper(trim(status)) = 'UNTRUSTED'
  AND (regexp_matches(doc_id, 'ca', 'i') OR regexp_matches(issuer, 'ca', 'i'))
