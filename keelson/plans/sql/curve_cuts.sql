-- The events at which the displayed curves are cut.
SELECT ship_id, event_day, event_type
FROM maintenance_align
WHERE event_type IN ('DD', 'UWC', 'PP', 'UWC+PP', 'UWI+PP')
