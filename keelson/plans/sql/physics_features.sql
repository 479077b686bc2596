SELECT ship_id, day, s.after_draft - s.fore_draft AS trim_m,
       coalesce(p.mid_draft, (s.fore_draft + s.after_draft) / 2) AS mid_draft,
       CASE WHEN d.displacement > 0 THEN pow(s.speed_through_water, 3) * pow(d.displacement, 2 / 3) END AS v3d23,
       ln(v3d23) AS log_v3d23,
       CASE WHEN ships.ship_type = 'W1' THEN 'W1' ELSE 'W2' END AS ship_type,
       coalesce(hours_full_speed >= 22 AND wind_scale <= 4, false) AS steady
FROM noon_parse p
JOIN outlier_scrub s USING (ship_id, day)
JOIN displacement_impute d USING (ship_id, day)
LEFT JOIN ships USING (ship_id)
