WITH daily AS (
    SELECT ship_id, (read_at::DATE - DATE '2021-01-01')::INTEGER AS day,
           greatest(last(reported_loss_pct ORDER BY read_at, reading_id), 0) AS loss_pct
    FROM loss_readings WHERE isfinite(reported_loss_pct) GROUP BY ship_id, day
)
SELECT d.ship_id, day, coalesce(event_day, 0) AS segment_start, loss_pct
FROM daily d
ASOF LEFT JOIN curve_cuts c ON d.ship_id = c.ship_id AND day >= event_day
QUALIFY count(*) OVER (PARTITION BY d.ship_id) >= 20
