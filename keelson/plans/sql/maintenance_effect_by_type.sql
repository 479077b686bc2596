SELECT r.event_type, count(*) AS n_events, count(DISTINCT r.ship_id) AS n_ships,
       median(days_since_hull_at_event::DOUBLE) AS median_days_since_hull, count(recovery_pct) AS n_measured,
       avg(sl_before_pct) FILTER (recovery_pct IS NOT NULL) AS mean_before_pct,
       avg(sl_after_pct) FILTER (recovery_pct IS NOT NULL) AS mean_after_pct,
       median(recovery_pct) AS median_recovery_pct, 0.55 * avg(recovery_pct) AS saving_t_per_day
FROM event_recovery r
JOIN event_resets USING (event_id)
WHERE r.event_type IN ('DD', 'UWC', 'PP', 'UWI', 'UWC+PP', 'UWI+PP')
GROUP BY r.event_type
