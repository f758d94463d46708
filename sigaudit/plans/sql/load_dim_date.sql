-- One date-dimension row per WIB date and hour of the fact table.
SELECT DISTINCT CAST(strftime(signing_time, '%Y%m%d%H') AS BIGINT) AS date_key,
       CAST(signing_time AS DATE) AS full_date, strftime(signing_time, '%B') AS month_name,
       CAST(year(signing_time) AS INTEGER) AS year, CAST(day(signing_time) AS INTEGER) AS day,
       CAST(hour(signing_time) AS INTEGER) AS hour
FROM fact_verifications WHERE signing_time IS NOT NULL
