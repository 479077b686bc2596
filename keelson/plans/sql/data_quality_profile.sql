SELECT ship_id, sum(n_reports)::BIGINT AS n_reports, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day,
       count(predict_fuel) AS n_predict, count(*) FILTER (is_hidden) AS n_hidden, count(foc_eq24) AS n_targets,
       count(*) FILTER (hours_full_speed >= 22 AND wind_scale <= 4) AS n_steady,
       100 * count(*) FILTER (sea_water_temp IS NULL) / count(*) AS sea_temp_missing_pct,
       100 * count(*) FILTER (displacement IS NULL) / count(*) AS displacement_missing_pct,
       coalesce(any_value(n_records), 0) AS n_audit
FROM noon_dedupe
JOIN noon_parse USING (ship_id, day)
JOIN fuel_target USING (ship_id, day)
LEFT JOIN (SELECT ship_id, count(*) AS n_records FROM cleaning_audit GROUP BY ship_id) USING (ship_id)
GROUP BY ship_id
