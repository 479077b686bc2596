SELECT d.ship_id, day,
       day - max(event_day) FILTER (event_type IN ('DD', 'UWC', 'UWC+PP')) AS days_since_hull,
       day - max(event_day) FILTER (event_type IN ('DD', 'PP', 'UWI+PP', 'UWC+PP')) AS days_since_prop,
       day - max(event_day) FILTER (event_type = 'DD') AS days_since_dd
FROM noon_dedupe d
LEFT JOIN maintenance_align e ON e.ship_id = d.ship_id AND event_day <= day
GROUP BY d.ship_id, day
