SELECT event_id, ship_id, event_day, event_type,
       count(*) FILTER (day BETWEEN event_day - 30 AND event_day - 1)::INTEGER AS n_before,
       count(*) FILTER (day BETWEEN event_day + 1 AND event_day + 30)::INTEGER AS n_after,
       median(speed_loss_pct) FILTER (day BETWEEN event_day - 30 AND event_day - 1) AS sl_before_pct,
       median(speed_loss_pct) FILTER (day BETWEEN event_day + 1 AND event_day + 30) AS sl_after_pct,
       CASE WHEN n_before >= 5 AND n_after >= 5 THEN sl_before_pct - sl_after_pct END AS recovery_pct
FROM maintenance_align
JOIN speed_loss_series USING (ship_id)
GROUP BY event_id, ship_id, event_day, event_type
