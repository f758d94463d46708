-- SAW and WP behaviour scores side by side with their labels.
WITH c AS ({behaviour_risk}),
r AS (
  SELECT event_id,
         round_even(0.4 * frequency + 0.2 * time + 0.4 * location_change, 2) AS saw,
         pow(CASE WHEN frequency = 0 THEN 0.01 ELSE frequency END, 0.4)
       * pow(CASE WHEN time = 0 THEN 0.01 ELSE time END, 0.2)
       * pow(CASE WHEN location_change = 0 THEN 0.01 ELSE location_change END, 0.4) AS raw
  FROM c),
s AS (
  SELECT event_id, saw,
         round_even(CASE WHEN (SELECT sum(raw) FROM r) > 0 THEN raw / (SELECT max(raw) FROM r) ELSE raw END, 2) AS wp
  FROM r)
SELECT event_id, saw, wp,
       CASE WHEN saw >= 0.7 THEN 'CRITICAL' WHEN saw >= 0.4 THEN 'WARNING' ELSE 'SAFE' END AS saw_label,
       CASE WHEN wp >= 0.7 THEN 'CRITICAL' WHEN wp >= 0.4 THEN 'WARNING' ELSE 'SAFE' END AS wp_label
FROM s
