SELECT c.ship_id, c.day, main_fuel AS active_fuel, days_since_hull, days_since_prop, trim_m, c.fouling_severity_score,
       horse_power / speed_through_water AS power_speed_ratio,
       list_position(['Good', 'Fair', 'Poor'], c.last_event_prop_cond) AS propeller_condition_score,
       coalesce(list_contains(fouling_types, 'slime'), false)::INTEGER AS has_slime,
       coalesce(list_contains(fouling_types, 'algae'), false)::INTEGER AS has_algae,
       coalesce(list_contains(fouling_types, 'barnacle'), false)::INTEGER AS has_barnacle,
       coalesce(list_contains(fouling_types, 'calcium'), false)::INTEGER AS has_calcium,
       coalesce(list_contains(fouling_types, 'tubeworm'), false)::INTEGER AS has_tubeworm
FROM clean_daily_job c
JOIN last_event_findings USING (ship_id, day)
LEFT JOIN maintenance_align ON event_id = last_event_id
WHERE steady
