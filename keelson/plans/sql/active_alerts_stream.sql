SELECT ship_id, reading_id, reported_loss_pct,
       CASE WHEN reported_loss_pct >= 12 THEN 'critical' ELSE 'warning' END AS alert_level
FROM loss_readings
WHERE isfinite(reported_loss_pct)
QUALIFY row_number() OVER (PARTITION BY ship_id ORDER BY read_at DESC, reading_id DESC) = 1 AND reported_loss_pct >= 8
