WITH latest AS (
    SELECT ship_id, day, coalesce(roll_speed_loss_pct, speed_loss_pct) AS loss, days_since_hull
    FROM speed_loss_series QUALIFY day = max(day) OVER (PARTITION BY ship_id)
), slopes AS (
    SELECT ship_id, regr_slope(roll_speed_loss_pct, place) AS slope
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ship_id ORDER BY day) AS place,
               count(*) OVER (PARTITION BY ship_id) AS n
        FROM speed_loss_series WHERE roll_speed_loss_pct IS NOT NULL
    )
    WHERE n >= 40 AND place > n - 60
    GROUP BY ship_id
), conditions AS (
    SELECT ship_id, last(propeller_condition ORDER BY event_day, event_id) AS propeller_condition
    FROM maintenance_align
    WHERE event_type IN ('DD', 'PP', 'UWI+PP', 'UWC+PP') AND propeller_condition IS NOT NULL
    GROUP BY ship_id
)
SELECT ship_id, day, loss AS speed_loss_pct, 3 * loss AS performance_loss_pct,
       CASE WHEN loss >= 6 THEN 'critical' WHEN loss >= 3 THEN 'warning' ELSE 'normal' END AS status,
       loss BETWEEN -2 AND 2 AS in_flat_band, days_since_hull AS days_since_cleaning,
       CASE WHEN slope > 0.02 THEN 'degrading' WHEN slope < -0.02 THEN 'improving' ELSE 'stable' END AS trend,
       propeller_condition
FROM latest LEFT JOIN slopes USING (ship_id) LEFT JOIN conditions USING (ship_id)
