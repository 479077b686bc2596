WITH limits(column_name, reason_code, reason) AS (
    VALUES ('full_spd_stw_slip', 'SLIP_IMPLAUSIBLE', 'slip must lie between -50 and 50'),
           ('diff_stw_sog_slip', 'SLIP_IMPLAUSIBLE', 'slip must lie between -50 and 50'),
           ('me_slip', 'SLIP_IMPLAUSIBLE', 'slip must lie between -50 and 50'),
           ('speed_through_water', 'OUT_OF_RANGE', 'must be above 1 and at most 30'),
           ('avg_speed', 'OUT_OF_RANGE', 'must be above 1 and at most 30'),
           ('fore_draft', 'OUT_OF_RANGE', 'must be above 2 and at most 25'),
           ('after_draft', 'OUT_OF_RANGE', 'must be above 2 and at most 25'),
           ('displacement', 'OUT_OF_RANGE', 'must be above 1000 and at most 400000'),
           ('me_avg_rpm', 'OUT_OF_RANGE', 'must be above 10 and at most 150')
), parsed AS (
    SELECT * FROM (SELECT * EXCLUDE (voyage, predict_fuel, is_hidden) FROM noon_parse)
    UNPIVOT (original_value FOR column_name IN (COLUMNS(* EXCLUDE (ship_id, day))))
), surviving AS (
    SELECT * FROM (SELECT * EXCLUDE (speed_suspect) FROM outlier_scrub)
    UNPIVOT (kept_value FOR column_name IN (COLUMNS(* EXCLUDE (ship_id, day))))
)
SELECT ship_id, day, column_name, original_value, 'scrubbed_to_nan' AS action, reason_code, reason
FROM parsed JOIN limits USING (column_name) ANTI JOIN surviving USING (ship_id, day, column_name)
UNION ALL
SELECT ship_id, day, 'foc_eq', total, 'scrubbed_to_nan', 'FUEL_ZERO_AT_FULL_SPEED',
       'no fuel was logged, so consumption is unknown'
FROM fuel_amounts WHERE NOT is_hidden AND total <= 0
UNION ALL
SELECT ship_id, day, 'hours_full_speed', hours_full_speed, 'scrubbed_to_nan', 'INSUFFICIENT_FULL_SPEED_HOURS',
       'too few hours to scale fuel to a day'
FROM noon_parse WHERE NOT is_hidden AND hours_full_speed < 4
UNION ALL
SELECT ship_id, day, 'stw_sog_gap', stw_sog_gap, 'flagged_excluded_from_training', 'SPEED_INCONSISTENT',
       'no reported current explains the speed gap'
FROM outlier_scrub WHERE speed_suspect
