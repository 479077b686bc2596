WITH segmented AS (
    SELECT d.ship_id, day, coalesce(event_day, 0) AS segment_start, admiralty_index
    FROM comparable_days d
    ASOF LEFT JOIN curve_cuts c ON d.ship_id = c.ship_id AND day >= event_day
    WHERE day BETWEEN 0 AND 1825
    QUALIFY count(*) OVER (PARTITION BY d.ship_id, segment_start) >= 5
), early AS (
    SELECT ship_id, segment_start, list_sort(list(admiralty_index ORDER BY day)[:greatest(5, count(*) // 5)]) AS indices
    FROM segmented GROUP BY ship_id, segment_start
), points AS (
    SELECT ship_id, day, segment_start, list_avg(indices[:greatest(2, len(indices) // 4)]) AS baseline_index,
           greatest(100 * (admiralty_index / baseline_index - 1), 0) AS raw_pct
    FROM segmented JOIN early USING (ship_id, segment_start)
    QUALIFY count(*) OVER (PARTITION BY ship_id) >= 20
)
SELECT *, list_sort(list(raw_pct) OVER nearby)[count(*) OVER nearby // 2 + 1] AS smooth_pct
FROM points
WINDOW nearby AS (PARTITION BY ship_id, segment_start ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
