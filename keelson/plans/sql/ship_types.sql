-- Every ship with clean days: its type and the hull clock of its last day.
SELECT ship_id, any_value(ship_type) AS ship_type, last(days_since_hull ORDER BY day) AS last_hull_clock
FROM clean_daily_job
GROUP BY ship_id
