WITH points AS (
    SELECT s.ship_id, day, coalesce(event_day, 0) AS segment_start, greatest(round(speed_loss_pct, 3), 0) AS raw_pct
    FROM (SELECT * FROM speed_loss_series QUALIFY count(*) OVER (PARTITION BY ship_id) >= 20) s
    ASOF LEFT JOIN curve_cuts c ON s.ship_id = c.ship_id AND day >= event_day
    WHERE day BETWEEN 0 AND 1825
)
SELECT *, list_sort(list(raw_pct) OVER nearby)[count(*) OVER nearby // 2 + 1] AS smooth_pct
FROM points
WINDOW nearby AS (PARTITION BY ship_id, segment_start ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
