SELECT ship_id, day, hull_contribution_pct IS NULL AS is_estimate,
       coalesce(hull_contribution_pct, least(82, 45 + 4 * current_pct)) AS hull_pct,
       coalesce(propeller_contribution_pct, least(30, 10 + 1.5 * current_pct, 96 - hull_pct)) AS propeller_pct,
       100 - hull_pct - propeller_pct AS other_pct,
       extra_foc * hull_pct / 100 AS hull_t, extra_foc * propeller_pct / 100 AS propeller_t,
       extra_foc * other_pct / 100 AS other_t, 100 * extra_foc / clean_foc AS extra_pct_of_base
FROM clean_hull_extra_fuel JOIN ship_cards USING (ship_id) LEFT JOIN loss_attribution USING (ship_id)
QUALIFY row_number() OVER (PARTITION BY ship_id ORDER BY day DESC) <= 14
