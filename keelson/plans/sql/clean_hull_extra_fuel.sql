SELECT ship_id, day, foc_eq24 AS actual_foc, reference_foc * exp(anchor) AS clean_foc,
       greatest(actual_foc - clean_foc, 0) AS extra_foc, 100 * (actual_foc / clean_foc - 1) AS over_base_pct,
       actual_foc > 1.04 * clean_foc AS is_high
FROM interval_days JOIN hull_intervals USING (ship_id, interval_no)
