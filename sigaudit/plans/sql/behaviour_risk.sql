-- Behaviour criteria per event: trailing 30-day frequency, WIB night hours, location change.
WITH a AS (
  SELECT event_id, user_id, ts, ts + INTERVAL 7 HOUR AS wib,
         CAST(try_cast(json_extract_string(props, '$.k') AS INTEGER) % 3 AS VARCHAR) AS location
  FROM events),
w AS (
  SELECT *,
         count(*) OVER (PARTITION BY user_id ORDER BY ts
                        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW) AS n,
         lag(location) OVER (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, event_id ASC NULLS LAST) AS prev_loc,
         row_number() OVER (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, event_id ASC NULLS LAST) AS pos
  FROM a)
SELECT event_id, user_id,
       CASE WHEN n > 50 THEN 1.0 WHEN n > 20 THEN 0.6 ELSE 0.2 END AS frequency,
       CASE WHEN hour(wib) IN (23, 0, 1, 2, 3, 4) THEN 1.0 ELSE 0.1 END AS time,
       CASE WHEN pos > 1 AND location IS DISTINCT FROM prev_loc THEN 1.0 ELSE 0.0 END AS location_change
FROM w
