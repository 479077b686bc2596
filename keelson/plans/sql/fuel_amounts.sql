-- Each day's five fuel amounts and their energy-equivalent sum, before any scrubbing.
SELECT ship_id, day, is_hidden, hours_full_speed,
       [coalesce(me_fullspeed_consump_hshfo, 0), coalesce(me_fullspeed_consump_ulsfo, 0),
        coalesce(me_fullspeed_consump_vlsfo, 0), coalesce(me_fullspeed_consump_lsmgo, 0),
        coalesce(me_fullspeed_consump_bio_hsfo, 0)] AS amounts,
       amounts[1] * 40.2 / 40.2 + amounts[2] * 41.2 / 40.2 + amounts[3] * 40.2 / 40.2
           + amounts[4] * 42.7 / 40.2 + amounts[5] * 39.4 / 40.2 AS total
FROM noon_parse
