SELECT DISTINCT ship_id, n_checks, correlation, slope, intercept, r_squared
FROM agreement_groups
WHERE scope = 'ship' AND n_checks >= 2
