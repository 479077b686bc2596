-- Every steady day as an equation y ~ x1 + x2 + x3 for each of the three curves; an unused regressor is 0.
WITH days AS (
    SELECT c.*, wind_head, rule_used IS NOT NULL AS is_reference, CASE WHEN thrust > 0 THEN thrust END AS push
    FROM clean_daily_job c
    JOIN weather_vectors USING (ship_id, day)
    LEFT JOIN reference_days USING (ship_id, day)
    WHERE steady AND foc_eq24 IS NOT NULL AND log_v3d23 IS NOT NULL
)
SELECT ship_id, day, is_reference, speed_suspect, 'fuel' AS curve, ln(foc_eq24) AS y, log_v3d23 AS x1,
       coalesce(wind_head, median(wind_head) FILTER (is_reference) OVER (PARTITION BY ship_id), 0) AS x2,
       coalesce(sea_height, median(sea_height) FILTER (is_reference) OVER (PARTITION BY ship_id), 0) AS x3
FROM days
UNION ALL
SELECT ship_id, day, is_reference, speed_suspect, 'hull', ln(push), ln(speed_through_water), ln(displacement), 0
FROM days
UNION ALL
SELECT ship_id, day, is_reference, speed_suspect, 'propeller', ln(foc_eq24 / push), ln(me_avg_rpm), 0, 0 FROM days
