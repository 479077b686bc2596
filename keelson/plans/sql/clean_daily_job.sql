SELECT p.* REPLACE (
           s.full_spd_stw_slip AS full_spd_stw_slip, s.diff_stw_sog_slip AS diff_stw_sog_slip, s.me_slip AS me_slip,
           s.speed_through_water AS speed_through_water, s.avg_speed AS avg_speed, s.fore_draft AS fore_draft,
           s.after_draft AS after_draft, s.me_avg_rpm AS me_avg_rpm, d.displacement AS displacement,
           t.sea_water_temp AS sea_water_temp, f.mid_draft AS mid_draft),
       foc_eq, foc_eq24, n_fuels, main_fuel, swt_imputed, disp_imputed, stw_sog_gap, speed_suspect,
       trim_m, v3d23, log_v3d23, ship_type, steady, days_since_hull, days_since_prop, days_since_dd,
       last_event_type, last_event_prop_cond, last_event_had_hard_fouling, fouling_severity_score
FROM noon_parse p
JOIN fuel_target USING (ship_id, day)
JOIN outlier_scrub s USING (ship_id, day)
JOIN sea_temp_impute t USING (ship_id, day)
JOIN displacement_impute d USING (ship_id, day)
JOIN physics_features f USING (ship_id, day)
JOIN maintenance_clocks USING (ship_id, day)
JOIN last_event_findings USING (ship_id, day)
