SELECT ship_id, floor(me_avg_rpm / 4)::INTEGER AS rpm_bin, count(*) AS n_days, avg(foc_eq24) AS mean_foc_eq24,
       CASE WHEN count(DISTINCT foc_eq24) > 1 AND count(DISTINCT days_since_hull) > 1
            THEN corr(foc_eq24, days_since_hull) END AS correlation
FROM clean_daily_job
WHERE foc_eq24 + me_avg_rpm + days_since_hull IS NOT NULL
GROUP BY ship_id, rpm_bin
