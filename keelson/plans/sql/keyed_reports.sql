-- The reports that name a ship and a whole day.
SELECT r.*, try_cast(n.number AS INTEGER) AS day,
       coalesce('PREDICT' IN (me_fullspeed_consump_hshfo, me_fullspeed_consump_ulsfo, me_fullspeed_consump_vlsfo,
                              me_fullspeed_consump_lsmgo, me_fullspeed_consump_bio_hsfo), false) AS has_predict
FROM noon_reports r
JOIN report_numbers n ON n.cell = r.noon_utc
WHERE trim(ship_id, ' ') <> '' AND n.number = floor(n.number) AND n.number BETWEEN -2147483648 AND 2147483647
