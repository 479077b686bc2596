WITH candidates AS (
    SELECT * FROM clean_daily_job
    WHERE steady AND foc_eq24 IS NOT NULL AND speed_through_water > 8 AND displacement > 0
    QUALIFY count(*) OVER (PARTITION BY ship_id) >= 20
), modes AS (
    SELECT ship_id, first(knots ORDER BY n DESC, knots) AS modal_speed
    FROM (SELECT ship_id, round(speed_through_water)::INTEGER AS knots, count(*) AS n FROM candidates GROUP BY ALL)
    GROUP BY ship_id
), at_speed AS (
    SELECT * FROM candidates JOIN modes USING (ship_id) WHERE abs(speed_through_water - modal_speed) <= 1.5
), usual AS (
    SELECT ship_id, list(displacement ORDER BY displacement)[count(*) // 2 + 1] AS usual_load
    FROM at_speed GROUP BY ship_id
), at_load AS (
    SELECT * FROM at_speed JOIN usual USING (ship_id)
    WHERE abs(displacement - usual_load) / usual_load <= 0.25
    QUALIFY count(*) OVER (PARTITION BY ship_id) >= 20
)
SELECT ship_id, day, modal_speed, true AS narrowed, 1e9 * foc_eq24 / v3d23 AS admiralty_index FROM at_load
UNION ALL
SELECT ship_id, day, modal_speed, false, 1e9 * foc_eq24 / v3d23
FROM candidates JOIN modes USING (ship_id) ANTI JOIN at_load USING (ship_id)
