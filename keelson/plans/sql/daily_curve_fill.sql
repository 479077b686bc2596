WITH calendar AS (
    SELECT ship_id, segment_start, unnest(generate_series(min(day), max(day)))::INTEGER AS day
    FROM display_series GROUP BY ship_id, segment_start HAVING count(*) >= 2
)
SELECT c.ship_id, c.day, c.segment_start,
       CASE WHEN b.day = c.day THEN b.smooth_pct
            ELSE b.smooth_pct + (a.smooth_pct - b.smooth_pct) * (c.day - b.day) / (a.day - b.day) END AS loss_pct,
       b.day = c.day AS is_observed
FROM calendar c
ASOF JOIN display_series b ON c.ship_id = b.ship_id AND c.day >= b.day
ASOF JOIN display_series a ON c.ship_id = a.ship_id AND c.day <= a.day
