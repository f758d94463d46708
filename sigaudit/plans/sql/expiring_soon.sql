-- Scored rows with under 999 validity days left, or all rows when none has.
WITH log AS ({forensic_log})
SELECT verification_id, validity_days, final_risk
FROM log
WHERE validity_days < 999 OR NOT EXISTS (SELECT 1 FROM log WHERE validity_days < 999)
