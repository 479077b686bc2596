SELECT *, speed_through_water - avg_speed AS stw_sog_gap,
       coalesce(abs(stw_sog_gap) > 3, false) AND NOT coalesce(abs(diff_stw_sog_slip - stw_sog_gap) <= 1.5, false)
           AS speed_suspect
FROM (
    SELECT ship_id, day,
           CASE WHEN abs(full_spd_stw_slip) <= 50 THEN full_spd_stw_slip END AS full_spd_stw_slip,
           CASE WHEN abs(diff_stw_sog_slip) <= 50 THEN diff_stw_sog_slip END AS diff_stw_sog_slip,
           CASE WHEN abs(me_slip) <= 50 THEN me_slip END AS me_slip,
           CASE WHEN speed_through_water > 1 AND speed_through_water <= 30 THEN speed_through_water END
               AS speed_through_water,
           CASE WHEN avg_speed > 1 AND avg_speed <= 30 THEN avg_speed END AS avg_speed,
           CASE WHEN fore_draft > 2 AND fore_draft <= 25 THEN fore_draft END AS fore_draft,
           CASE WHEN after_draft > 2 AND after_draft <= 25 THEN after_draft END AS after_draft,
           CASE WHEN displacement > 1000 AND displacement <= 400000 THEN displacement END AS displacement,
           CASE WHEN me_avg_rpm > 10 AND me_avg_rpm <= 150 THEN me_avg_rpm END AS me_avg_rpm
    FROM noon_parse
)
