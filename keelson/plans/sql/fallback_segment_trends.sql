WITH points AS (
    SELECT ship_id, segment_start, 'daily-pct' AS source, day, loss_pct AS pct
    FROM reported_series SEMI JOIN noon_dedupe USING (ship_id)
    UNION ALL
    SELECT ship_id, segment_start, 'derived', day, smooth_pct
    FROM derived_series ANTI JOIN reported_series USING (ship_id)
)
SELECT ship_id, segment_start, source, count(*) AS n_points, min(day) AS first_day, max(day) AS last_day,
       regr_slope(pct, day) AS slope_per_day,
       greatest(avg(pct) + slope_per_day * (first_day - avg(day)), 0) AS start_pct,
       greatest(avg(pct) + slope_per_day * (last_day - avg(day)), 0) AS end_pct
FROM points
GROUP BY ship_id, segment_start, source
HAVING count(*) >= 3
