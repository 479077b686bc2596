WITH fired(ship_id, rule_name, kind, priority) AS (
    SELECT ship_id, 'clean_now', 'hull_cleaning', 'high' FROM ship_cards WHERE current_pct > threshold_pct + 1
    UNION ALL
    SELECT ship_id, 'clean_next_port', 'hull_cleaning', NULL FROM ship_cards
    WHERE current_pct > threshold_pct AND current_pct <= threshold_pct + 1
    UNION ALL
    SELECT ship_id, 'cleaning_worn_out', 'drydock_evaluation', 'critical' FROM ship_cards
    WHERE current_pct > threshold_pct AND clean_count >= 3
    UNION ALL
    SELECT ship_id, 'old_and_degrading', 'drydock_evaluation', NULL FROM ship_latest_state JOIN ships USING (ship_id)
    WHERE age_years > 15 AND trend = 'degrading'
    UNION ALL
    SELECT ship_id, 'dock_overdue', 'drydock_evaluation', NULL FROM maintenance_clocks
    GROUP BY ship_id HAVING last(days_since_dd ORDER BY day) > 1825
    UNION ALL
    SELECT ship_id, 'sudden_rise', 'performance_anomaly', NULL FROM monthly_loss_anomalies
    GROUP BY ship_id HAVING last(is_anomaly ORDER BY month_start)
), duties(kind, department) AS (
    VALUES ('hull_cleaning', 'ENGINE'), ('drydock_evaluation', 'ENGINE'), ('drydock_evaluation', 'MANAGEMENT'),
           ('performance_anomaly', 'ENGINE'), ('performance_anomaly', 'TECHNICAL')
)
SELECT ship_id, rule_name, department, kind, priority
FROM fired JOIN duties USING (kind) SEMI JOIN ship_cards USING (ship_id)
