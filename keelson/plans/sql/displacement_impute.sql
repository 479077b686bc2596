SELECT ship_id, day, coalesce(reported, cargo_on_board + offset_used) AS displacement,
       reported IS NULL AND cargo_on_board + offset_used IS NOT NULL AS disp_imputed, offset_used
FROM (
    SELECT ship_id, day, s.displacement AS reported, cargo_on_board,
           coalesce(median(s.displacement - cargo_on_board) OVER (PARTITION BY ship_id),
                    median(s.displacement - cargo_on_board) OVER ()) AS offset_used
    FROM outlier_scrub s JOIN noon_parse USING (ship_id, day)
)
