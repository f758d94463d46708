-- Weighted-sum behaviour risk per event (weights 0.4, 0.2, 0.4), two places half to even.
SELECT event_id, round_even(0.4 * frequency + 0.2 * time + 0.4 * location_change, 2) AS saw
FROM ({behaviour_risk}) AS c
