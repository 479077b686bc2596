SELECT severity_rank, ship_id, current_pct, penalty_t_per_day,
       CASE WHEN status = 'good' THEN 'none' WHEN status = 'watch' THEN 'watch'
            WHEN clean_count >= 3 THEN 'evaluate_drydock' ELSE 'schedule_cleaning' END AS action,
       buffer_days, avg(current_pct) OVER () AS fleet_avg_pct,
       count(*) FILTER (status = 'crit') OVER () AS n_over_threshold,
       coalesce(sum(penalty_t_per_day) FILTER (status = 'crit') OVER (), 0) AS over_penalty_t_per_day
FROM ship_cards JOIN ship_advice USING (ship_id)
QUALIFY severity_rank <= 5
