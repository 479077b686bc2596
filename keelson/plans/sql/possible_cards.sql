-- The card that each of a ship's curves would give, before one curve is chosen.
WITH curves AS (
    SELECT ship_id, source, list(pct ORDER BY day) AS points, max(day) AS last_day
    FROM (
        SELECT ship_id, 'iso' AS source, day, smooth_pct AS pct FROM display_series
        UNION ALL SELECT ship_id, 'daily-pct', day, loss_pct FROM reported_series
        UNION ALL SELECT ship_id, 'derived', day, smooth_pct FROM derived_series
    )
    GROUP BY ship_id, source
), history AS (
    SELECT ship_id, max(event_day) AS last_cut, count(*) FILTER (event_type <> 'DD') AS n_cleanings
    FROM curve_cuts GROUP BY ship_id
)
SELECT ship_id, t.ship_type, source,
       CASE WHEN source = 'iso' THEN points[-1] ELSE list_sort(points[-15:])[8] END AS current_pct,
       list_transform(range(24), lambda m: points[m * (len(points) - 1) // 23 + 1]) AS trend_pct,
       coalesce(CASE WHEN source = 'iso' THEN days_since_cleaning ELSE last_hull_clock END,
                greatest(last_day - coalesce(last_cut, 0), 0)) AS days_clean,
       coalesce(n_cleanings, 0) AS clean_count, 0.55 * current_pct AS penalty_t_per_day,
       CASE WHEN isfinite(ships.threshold_pct) THEN ships.threshold_pct
            WHEN source = 'iso' THEN 6 WHEN t.ship_type = 'W1' THEN 8 ELSE 7 END AS threshold_pct
FROM curves
JOIN ship_types t USING (ship_id)
LEFT JOIN ship_latest_state USING (ship_id)
LEFT JOIN history USING (ship_id)
LEFT JOIN ships USING (ship_id)
