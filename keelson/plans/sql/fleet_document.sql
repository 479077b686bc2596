WITH entries AS (
    SELECT a.event_id, a.ship_id, a.event_day, e.* EXCLUDE (event_id, ship_id, event_day),
           list_transform([draft_fwd_m, draft_aft_m], lambda cell:
               CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                         AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END) AS drafts
    FROM maintenance_align a JOIN maintenance_events e ON e.event_id = a.event_id
), history AS (
    SELECT ship_id,
           list(struct_pack(event_day, event_type, propeller_condition, hull_fouling_type, hull_coating_condition,
                            cavitation_found, draft_fwd_m := drafts[1], draft_aft_m := drafts[2])
                ORDER BY event_day, event_id) AS logged
    FROM entries GROUP BY ship_id
)
SELECT ship_id, ship_type, count(*)::INTEGER AS n_days, count(predict_fuel)::INTEGER AS n_predictions,
       coalesce(any_value(logged), []) AS maintenance,
       list(struct_pack(day, speed_through_water, displacement, foc_eq24, steady, is_hidden, days_since_hull,
                        predict_fuel, predicted_mt := predicted_value) ORDER BY day) AS daily
FROM clean_daily_job
LEFT JOIN backbone_submission USING (ship_id, day)
LEFT JOIN history USING (ship_id)
GROUP BY ship_id, ship_type
