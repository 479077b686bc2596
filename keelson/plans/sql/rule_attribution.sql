SELECT event_id, ship_id, event_day,
       CASE WHEN total = 0 THEN 0 ELSE round_even(100 * fouling_severity / total, 0)::INTEGER END
           AS hull_contribution_pct,
       CASE WHEN total = 0 THEN 0 ELSE 100 - hull_contribution_pct END AS propeller_contribution_pct,
       CASE WHEN total = 0 THEN 'NONE'
            WHEN hull_contribution_pct >= 70 THEN 'HULL_FOULING'
            WHEN propeller_contribution_pct >= 70 THEN 'PROPELLER_ROUGHNESS'
            ELSE 'COMBINED' END AS primary_cause,
       row_number() OVER (PARTITION BY ship_id ORDER BY event_day DESC, event_id DESC) = 1 AS is_latest
FROM (
    SELECT *, fouling_severity + CASE propeller_condition WHEN 'Good' THEN 0 WHEN 'Fair' THEN 4 WHEN 'Poor' THEN 8 END
               AS total
    FROM maintenance_align
)
WHERE total IS NOT NULL
