WITH line AS (
    SELECT count(*) AS n_rows,
           CASE WHEN count(DISTINCT log_v3d23) > 1 THEN regr_intercept(log_target, log_v3d23) END AS intercept,
           CASE WHEN count(DISTINCT log_v3d23) > 1 THEN regr_slope(log_target, log_v3d23) END AS slope,
           median(log_v3d23) AS anchor_median
    FROM training_rows
)
SELECT line.*, avg(100 * abs(exp(intercept + slope * log_v3d23) - foc_eq24) / foc_eq24) AS mape_pct,
       sqrt(avg(pow(exp(intercept + slope * log_v3d23) - foc_eq24, 2))) AS rmse
FROM line LEFT JOIN training_rows ON true
GROUP BY ALL
