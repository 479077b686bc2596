SELECT ship_id, interval_no, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
       CASE WHEN count(*) FILTER (days_since_hull <= 45) >= 5 THEN median(residual) FILTER (days_since_hull <= 45)
            WHEN count(*) >= 5 THEN median(residual) FILTER (place <= 15)
            ELSE any_value(ship_median) END AS anchor,
       CASE WHEN count(*) FILTER (days_since_hull <= 45) >= 5 THEN 'clean_window'
            WHEN count(*) >= 5 THEN 'first_days'
            ELSE 'whole_ship' END AS anchor_rule
FROM (
    SELECT *, row_number() OVER (PARTITION BY ship_id, interval_no ORDER BY day) AS place,
           median(residual) OVER (PARTITION BY ship_id) AS ship_median
    FROM interval_days
)
GROUP BY ship_id, interval_no
