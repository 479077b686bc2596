WITH drift AS (
    SELECT ship_id, count(*) AS n_rows, least(count(hull_resid), count(prop_resid)) AS n_known,
           greatest(median(hull_resid), 0) AS hull, greatest(median(prop_resid), 0) AS propeller
    FROM (SELECT * FROM thrust_residuals QUALIFY row_number() OVER (PARTITION BY ship_id ORDER BY day DESC) <= 120)
    GROUP BY ship_id
)
SELECT ship_id,
       CASE WHEN n_known >= 10 AND hull + propeller > 1e-9
            THEN round_even(100 * hull / (hull + propeller), 0)::INTEGER END AS hull_contribution_pct,
       100 - hull_contribution_pct AS propeller_contribution_pct,
       CASE WHEN n_known < 10 THEN 'INDETERMINATE'
            WHEN hull + propeller <= 1e-9 THEN 'CLEAN'
            WHEN hull_contribution_pct >= 60 THEN 'HULL_FOULING'
            WHEN propeller_contribution_pct >= 60 THEN 'PROPELLER_ROUGHNESS'
            ELSE 'COMBINED' END AS primary_cause,
       (CASE WHEN n_known < 10 THEN n_known ELSE n_rows END)::INTEGER AS window_days
FROM drift
