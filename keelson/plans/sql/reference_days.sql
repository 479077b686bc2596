WITH eligible AS (
    SELECT ship_id, day, days_since_hull, row_number() OVER (PARTITION BY ship_id ORDER BY day) AS place,
           count(*) OVER ship AS n_eligible, quantile_cont(days_since_hull::DOUBLE, 0.25) OVER ship AS quartile
    FROM clean_daily_job
    WHERE steady AND foc_eq24 IS NOT NULL AND log_v3d23 IS NOT NULL
    WINDOW ship AS (PARTITION BY ship_id)
), proposed AS (
    SELECT ship_id, day, 1 AS preference FROM eligible WHERE days_since_hull <= 45
    UNION ALL
    SELECT ship_id, day, 2 FROM eligible
    WHERE days_since_hull <= quartile
      AND ship_id IN (SELECT ship_id FROM clean_daily_job GROUP BY ship_id HAVING count(days_since_hull) >= 40)
    UNION ALL
    SELECT ship_id, day, 3 FROM eligible WHERE place <= greatest(20, n_eligible // 3)
)
SELECT ship_id, day, ['clean_window', 'lowest_quartile', 'earliest'][preference] AS rule_used, n_ref_days
FROM (SELECT *, count(*) OVER (PARTITION BY ship_id, preference) AS n_ref_days FROM proposed)
WHERE n_ref_days >= 20 OR preference = 3
QUALIFY preference = min(preference) OVER (PARTITION BY ship_id)
