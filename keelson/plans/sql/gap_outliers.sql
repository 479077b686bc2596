SELECT check_id, ship_id, gap_pct, q1, q3, side
FROM agreement_groups
WHERE scope = 'ship' AND side IS NOT NULL
