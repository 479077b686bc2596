SELECT ship_id, segment_start, count(*) AS n_points, min(day) AS first_day, max(day) AS last_day,
       regr_slope(smooth_pct, day) AS slope_per_day,
       greatest(avg(smooth_pct) + slope_per_day * (first_day - avg(day)), 0) AS start_pct,
       greatest(avg(smooth_pct) + slope_per_day * (last_day - avg(day)), 0) AS end_pct
FROM display_series
GROUP BY ship_id, segment_start
HAVING count(*) >= 3
