SELECT check_id, ship_id, consumption_t / run_hours * 24 AS system_foc, manual_foc,
       CASE WHEN isfinite(speed_kn) THEN 50 + (speed_kn - 14) * 3.2 END AS baseline_foc,
       (system_foc - baseline_foc) / nullif(baseline_foc, 0) * 100 AS diff_pct,
       (manual_foc - system_foc) / system_foc * 100 AS gap_pct,
       abs(gap_pct) <= CASE WHEN isfinite(tolerance_pct) THEN tolerance_pct ELSE 2 END AS agree,
       abs(gap_pct) > 5 AS far_off
FROM fuel_checks
WHERE isfinite(consumption_t + run_hours + manual_foc) AND least(consumption_t, run_hours, manual_foc) > 0
