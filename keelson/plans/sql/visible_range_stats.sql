WITH ranges AS (
    SELECT ship_id, unnest(['2w', '3m', '1y', '3y', 'all']) AS range_name,
           1825 - unnest([14, 90, 365, 1095, 1825]) AS start
    FROM (SELECT DISTINCT ship_id FROM display_series)
)
SELECT r.ship_id, range_name, count(day) AS n_points,
       (SELECT count(*) FROM curve_cuts c WHERE c.ship_id = r.ship_id AND event_day BETWEEN start AND 1825) AS n_events,
       coalesce(list(smooth_pct ORDER BY smooth_pct)[97 * (count(*) - 1) // 100 + 1], 0) AS p97_pct
FROM ranges r
LEFT JOIN display_series d ON d.ship_id = r.ship_id AND day >= start
GROUP BY r.ship_id, range_name, start
