SELECT ship_id, count(*) AS n_checks, avg(gap_pct) AS mean_gap_pct,
       stddev_samp(gap_pct) / sqrt(n_checks) * CASE WHEN n_checks > 30 THEN 1.96 ELSE 2.262 END AS margin,
       mean_gap_pct - margin AS lower_bound, mean_gap_pct + margin AS upper_bound
FROM check_comparisons
GROUP BY ship_id
HAVING count(*) >= 2
