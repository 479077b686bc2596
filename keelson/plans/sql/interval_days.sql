-- The judged days with the number of their interval between hull cleanings.
SELECT * EXCLUDE (opens), count(*) FILTER (opens) OVER (PARTITION BY ship_id ORDER BY day)::INTEGER AS interval_no
FROM (
    SELECT f.*, days_since_hull,
           row_number() OVER along > 1 AND days_since_hull IS NOT NULL
               AND coalesce(lag(days_since_hull) OVER along > days_since_hull + 1, true) AS opens
    FROM fuel_reference_fit f JOIN maintenance_clocks USING (ship_id, day)
    WINDOW along AS (PARTITION BY ship_id ORDER BY day)
)
