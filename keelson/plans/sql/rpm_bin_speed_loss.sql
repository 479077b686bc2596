WITH candidates AS (
    SELECT ship_id, day, day - days_since_hull AS cleaning_day, floor(me_avg_rpm / 4)::INTEGER AS rpm_bin,
           speed_through_water, days_since_hull
    FROM clean_daily_job
    WHERE steady AND speed_through_water + me_avg_rpm + days_since_hull IS NOT NULL
), pool AS (
    SELECT ship_id, cleaning_day, rpm_bin AS reference_bin, avg(speed_through_water) AS reference_speed_kn
    FROM candidates WHERE days_since_hull <= 30 GROUP BY ALL
)
SELECT ship_id, day, cleaning_day, rpm_bin, reference_bin, reference_speed_kn,
       reference_speed_kn - speed_through_water AS loss_kn, 100 * loss_kn / reference_speed_kn AS loss_pct
FROM candidates JOIN pool USING (ship_id, cleaning_day)
QUALIFY row_number() OVER (PARTITION BY ship_id, day ORDER BY abs(reference_bin - rpm_bin), reference_bin) = 1
