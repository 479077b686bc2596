WITH kept AS (
    SELECT * FROM keyed_reports SEMI JOIN noon_dedupe USING (report_id)
), numbers AS (
    SELECT report_id, list_filter([COLUMNS(* EXCLUDE (report_id))], lambda cell:
               regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(try_cast(cell AS DOUBLE)))[1]::DOUBLE AS "\0"
    FROM (SELECT * EXCLUDE (source_file, received_at, ship_id, voyage, noon_utc, day, has_predict) FROM kept)
)
SELECT ship_id, day, voyage, n.* EXCLUDE (report_id),
       'ME_FULLSPEED_CONSUMP_' || CASE 'PREDICT'
           WHEN k.me_fullspeed_consump_bio_hsfo THEN 'BIO_HSFO'
           WHEN k.me_fullspeed_consump_lsmgo THEN 'LSMGO'
           WHEN k.me_fullspeed_consump_vlsfo THEN 'VLSFO'
           WHEN k.me_fullspeed_consump_ulsfo THEN 'ULSFO'
           WHEN k.me_fullspeed_consump_hshfo THEN 'HSHFO' END AS predict_fuel,
       coalesce(k.horse_power = 'HIDDEN', false) AS is_hidden
FROM kept k
JOIN numbers n ON n.report_id = k.report_id
