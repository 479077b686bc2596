SELECT c.ship_id, count(*) AS n_checks, count(*) FILTER (abs(gap_pct) <= 2) AS n_agree, avg(gap_pct) AS mean_gap_pct,
       stddev_samp(gap_pct) AS sd_gap_pct, last(check_id ORDER BY checked_at, check_id) AS last_check_id
FROM check_comparisons c JOIN fuel_checks USING (check_id)
GROUP BY c.ship_id
