WITH records AS (
    SELECT c.ship_id, count(*) AS n, list(agree::INTEGER ORDER BY checked_at, check_id) AS verdicts
    FROM check_comparisons c JOIN fuel_checks USING (check_id) GROUP BY c.ship_id
)
SELECT ship_id, coalesce(n, 0) AS n_checks, CASE WHEN n >= 10 THEN list_sum(verdicts[-10:]) / 10 END
           AS recent_agreement,
       round(CASE lower(vessel_class) WHEN 'container' THEN 1.5 WHEN 'tanker' THEN 2.5 ELSE 2.0 END
             * CASE WHEN recent_agreement >= 0.95 THEN 0.8 WHEN recent_agreement < 0.7 THEN 1.3 ELSE 1.0 END
             * CASE WHEN age_years > 15 THEN 1.2 ELSE 1.0 END, 1)::DOUBLE AS tolerance_pct
FROM records FULL JOIN ships USING (ship_id)
