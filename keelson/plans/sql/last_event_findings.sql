SELECT d.ship_id, day, event_id AS last_event_id,
       CASE WHEN event_id IS NULL THEN 'NONE' ELSE event_type END AS last_event_type,
       propeller_condition AS last_event_prop_cond, had_hard_fouling AS last_event_had_hard_fouling,
       fouling_severity::DOUBLE AS fouling_severity_score
FROM noon_dedupe d
LEFT JOIN maintenance_align e ON e.ship_id = d.ship_id AND event_day <= day AND event_type IS DISTINCT FROM 'UWI'
QUALIFY row_number() OVER (PARTITION BY d.ship_id, day ORDER BY event_day DESC, event_id DESC) = 1
