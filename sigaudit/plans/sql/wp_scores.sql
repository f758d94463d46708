-- Weighted-product behaviour risk per event over the batch maximum, two places.
WITH c AS ({behaviour_risk}),
r AS (
  SELECT event_id,
         pow(CASE WHEN frequency = 0 THEN 0.01 ELSE frequency END, 0.4)
       * pow(CASE WHEN time = 0 THEN 0.01 ELSE time END, 0.2)
       * pow(CASE WHEN location_change = 0 THEN 0.01 ELSE location_change END, 0.4) AS raw
  FROM c)
SELECT event_id,
       round_even(CASE WHEN (SELECT sum(raw) FROM r) > 0 THEN raw / (SELECT max(raw) FROM r) ELSE raw END, 2) AS wp
FROM r
