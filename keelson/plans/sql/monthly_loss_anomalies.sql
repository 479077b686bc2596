WITH months AS (
    SELECT ship_id, date_trunc('month', DATE '2021-01-01' + day)::DATE AS month_start, count(*)::INTEGER AS n_days,
           avg(speed_loss_pct) AS mean_loss_pct
    FROM speed_loss_series GROUP BY ship_id, month_start
)
SELECT m.*, m.mean_loss_pct - p.mean_loss_pct AS rise_pct, coalesce(rise_pct > 2, false) AS is_anomaly
FROM months m
LEFT JOIN months p ON p.ship_id = m.ship_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
