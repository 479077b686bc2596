SELECT ship_id, day, count(*)::INTEGER AS n_events, max(event_day) AS latest_event_day, foc_eq24
FROM training_rows JOIN maintenance_align USING (ship_id) JOIN ships USING (ship_id)
WHERE model_role = 'train' AND event_type IS DISTINCT FROM 'UWI' AND sample_weight = 1
  AND day BETWEEN event_day + 1 AND event_day + 35
GROUP BY ship_id, day, foc_eq24
