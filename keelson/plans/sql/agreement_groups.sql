-- Every comparison twice, under its ship and under the fleet, with that group's statistics.
WITH scoped AS (
    SELECT 'ship' AS scope, *, system_foc - manual_foc AS difference FROM check_comparisons
    UNION ALL
    SELECT 'fleet', * REPLACE ('ALL' AS ship_id), system_foc - manual_foc FROM check_comparisons
), summary AS (
    SELECT scope, ship_id, count(*) AS n_checks,
           count(DISTINCT system_foc) > 1 AS system_varies, count(DISTINCT manual_foc) > 1 AS manual_varies,
           count(DISTINCT difference) = 1 AS all_alike, avg(difference) AS mean_diff,
           stddev_samp(difference) AS sd_diff,
           mean_diff - 1.96 * sd_diff AS lower_limit, mean_diff + 1.96 * sd_diff AS upper_limit,
           CASE WHEN system_varies AND manual_varies THEN corr(system_foc, manual_foc) ELSE 0 END AS correlation,
           CASE WHEN system_varies THEN regr_slope(manual_foc, system_foc) END AS slope,
           CASE WHEN system_varies THEN regr_intercept(manual_foc, system_foc) END AS intercept,
           CASE WHEN system_varies AND manual_varies THEN regr_r2(manual_foc, system_foc) END AS r_squared,
           list(gap_pct ORDER BY gap_pct)[count(*) // 4 + 1] AS q1,
               list(gap_pct ORDER BY gap_pct)[3 * count(*) // 4 + 1] AS q3
    FROM scoped GROUP BY scope, ship_id
)
SELECT *, all_alike OR difference BETWEEN lower_limit AND upper_limit AS within_limits,
       CASE WHEN n_checks < 4 THEN NULL
            WHEN gap_pct < q1 - 1.5 * (q3 - q1) THEN 'low'
            WHEN gap_pct > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM scoped JOIN summary USING (scope, ship_id)
