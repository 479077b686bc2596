SELECT ship_id, count(rate)::INTEGER AS n_intervals, median(rate) AS fouling_rate_pct_per_100d
FROM (
    SELECT ship_id, CASE WHEN count(days_since_hull) >= 30 AND max(days_since_hull) - min(days_since_hull) > 60
                         THEN 100 * regr_slope(speed_loss_pct, days_since_hull) END AS rate
    FROM speed_loss_series GROUP BY ship_id, interval_no
)
GROUP BY ship_id
