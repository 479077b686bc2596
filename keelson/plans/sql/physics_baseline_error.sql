WITH lines AS (
    SELECT s.ship_id, count(t.day) AS n_train,
           CASE WHEN min(log_v3d23) < max(log_v3d23) THEN regr_intercept(log_target, log_v3d23) END AS intercept,
           CASE WHEN min(log_v3d23) < max(log_v3d23) THEN regr_slope(log_target, log_v3d23) END AS slope
    FROM (SELECT DISTINCT ship_id FROM holdout_windows) s
    LEFT JOIN training_rows t ON t.ship_id <> s.ship_id
    GROUP BY s.ship_id
)
SELECT ship_id, n_train, count(*) AS n_test, intercept, slope,
       avg(100 * abs(exp(intercept + slope * log_v3d23) - foc_eq24) / foc_eq24) AS mape_pct,
       sqrt(avg(pow(exp(intercept + slope * log_v3d23) - foc_eq24, 2))) AS rmse
FROM training_rows JOIN lines USING (ship_id) SEMI JOIN holdout_windows USING (ship_id, day)
GROUP BY ALL
