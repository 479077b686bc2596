SELECT *, CASE WHEN count(*) OVER recent >= 5 THEN avg(speed_loss_pct) OVER recent END AS roll_speed_loss_pct
FROM (
    SELECT ship_id, day, interval_no, days_since_hull,
           100 * (least(greatest(exp(residual - anchor), 0.7), 1.6) - 1) AS performance_loss_pct,
           performance_loss_pct / 3 AS speed_loss_pct
    FROM interval_days JOIN hull_intervals USING (ship_id, interval_no)
)
WINDOW recent AS (PARTITION BY ship_id ORDER BY day ROWS 29 PRECEDING)
