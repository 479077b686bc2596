WITH numbers AS (
    SELECT report_id, list_filter([COLUMNS(* EXCLUDE (report_id))], lambda cell:
               regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(try_cast(cell AS DOUBLE)))[1]::DOUBLE AS "\0"
    FROM (SELECT * EXCLUDE (source_file, received_at, ship_id, voyage, noon_utc) FROM noon_reports)
), offered AS (
    SELECT 'clean' AS stage, *, predict_fuel IS NOT NULL AS asks FROM clean_daily_job
    UNION ALL BY NAME
    SELECT 'raw' AS stage, r.ship_id, k.day, n.* EXCLUDE (report_id), false AS disp_imputed,
           'PREDICT' IN (r.me_fullspeed_consump_hshfo, r.me_fullspeed_consump_ulsfo, r.me_fullspeed_consump_vlsfo,
                         r.me_fullspeed_consump_lsmgo, r.me_fullspeed_consump_bio_hsfo) AS asks
    FROM noon_reports r
    JOIN numbers n ON n.report_id = r.report_id
    LEFT JOIN keyed_reports k ON k.report_id = r.report_id
), counted AS (
    SELECT stage, count(*) AS n_rows,
           count(*) - count(day) AS key,
           count(day) - count(DISTINCT (ship_id, day)) FILTER (day IS NOT NULL) AS duplicate_key,
           count(*) FILTER (
               greatest(abs(full_spd_stw_slip), abs(diff_stw_sog_slip), abs(me_slip)) > 50
               OR least(speed_through_water, avg_speed) <= 1 OR greatest(speed_through_water, avg_speed) > 30
               OR least(fore_draft, after_draft) <= 2 OR greatest(fore_draft, after_draft) > 25
               OR me_avg_rpm <= 10 OR me_avg_rpm > 150
               OR NOT disp_imputed AND (displacement <= 1000 OR displacement > 400000)
           ) AS range,
           if(stage = 'clean', count(*) FILTER (days_since_hull < 0 OR days_since_prop < 0 OR days_since_dd < 0), NULL)
               AS clock,
           if(stage = 'clean', (
               SELECT count(*) FROM noon_dedupe
               ANTI JOIN (SELECT * FROM clean_daily_job WHERE predict_fuel IS NOT NULL) USING (ship_id, day)
               WHERE has_predict
           ), NULL) AS predict_lost,
           count(*) - count(sea_water_temp) AS sea_temp_missing,
           count(*) - count(displacement) AS displacement_missing,
           count(*) FILTER (
               asks AND speed_through_water + me_avg_rpm + propeller_speed + displacement + hours_full_speed IS NULL
           ) AS predict_inputs
    FROM offered
    GROUP BY stage
)
SELECT stage, check_name, check_name NOT IN ('sea_temp_missing', 'displacement_missing', 'predict_inputs') AS blocking,
       n_rows, n_bad, NOT bool_or(blocking AND n_bad > 0) OVER (PARTITION BY stage) AS released
FROM counted UNPIVOT (n_bad FOR check_name IN (COLUMNS(* EXCLUDE (stage, n_rows))))
