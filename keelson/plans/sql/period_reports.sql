WITH periods AS (
    SELECT request_id, ship_id, date_from - DATE '2021-01-01' AS first_day, date_to - DATE '2021-01-01' AS last_day
    FROM report_requests WHERE ship_id IS NOT NULL AND date_from <= date_to
), answers AS (
    SELECT request_id, count(day) AS n_days, avg(speed_loss_pct) AS avg_speed_loss_pct,
           max(speed_loss_pct) AS max_speed_loss_pct, sum(0.55 * greatest(speed_loss_pct, 0)) AS fuel_waste_mt,
           (SELECT count(*) FROM maintenance_align e
            WHERE e.ship_id = p.ship_id AND event_day BETWEEN first_day AND last_day) AS n_events
    FROM periods p
    LEFT JOIN speed_loss_series s ON s.ship_id = p.ship_id AND day BETWEEN first_day AND last_day
    GROUP BY request_id, p.ship_id, first_day, last_day
)
SELECT r.request_id, a.request_id IS NOT NULL AS is_valid, a.* EXCLUDE (request_id)
FROM report_requests r LEFT JOIN answers a ON a.request_id = r.request_id
