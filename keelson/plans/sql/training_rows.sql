SELECT ship_id, day, foc_eq24, log_v3d23, ln(foc_eq24) AS log_target,
       (CASE WHEN steady THEN 1 ELSE 0.3 END)::DOUBLE AS sample_weight
FROM clean_daily_job
WHERE foc_eq24 > 3 AND log_v3d23 IS NOT NULL AND hours_full_speed >= 6 AND NOT speed_suspect
