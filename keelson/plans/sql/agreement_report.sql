SELECT scope, ship_id, n_checks, avg((abs(gap_pct) <= 2)::INTEGER) AS agreement_rate,
       avg(gap_pct) AS mean_gap_pct, stddev_samp(gap_pct) AS sd_gap_pct,
       avg(system_foc) AS system_mean, min(system_foc) AS system_min, max(system_foc) AS system_max,
       avg(manual_foc) AS manual_mean, min(manual_foc) AS manual_min, max(manual_foc) AS manual_max,
       correlation, slope, intercept, r_squared, mean_diff, lower_limit, upper_limit,
       avg(within_limits::INTEGER) AS within_limits_rate, count(side) AS n_outliers
FROM agreement_groups
WHERE n_checks >= 3
GROUP BY ALL
