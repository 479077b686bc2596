SELECT check_id, ship_id, (system_foc + manual_foc) / 2 AS pair_mean, difference, mean_diff, sd_diff,
       lower_limit, upper_limit, within_limits
FROM agreement_groups
WHERE scope = 'ship' AND n_checks >= 3
