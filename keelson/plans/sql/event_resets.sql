SELECT event_id, ship_id, event_day, event_type,
       CASE WHEN event_type IN ('DD', 'UWC+PP') THEN ['hull', 'propeller']
            WHEN event_type = 'UWC' THEN ['hull']
            WHEN event_type IN ('PP', 'UWI+PP') THEN ['propeller']
            ELSE [] END AS resets,
       len(resets) = 0 AS is_inspection_only,
       event_day - (SELECT max(h.event_day) FROM maintenance_align h
                    WHERE h.ship_id = e.ship_id AND h.event_day <= e.event_day
                      AND h.event_type IN ('DD', 'UWC', 'UWC+PP')) AS days_since_hull_at_event
FROM maintenance_align e
