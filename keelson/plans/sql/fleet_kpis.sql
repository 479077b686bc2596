SELECT label AS status, count(ship_id) AS n_ships, avg(current_pct) AS avg_loss_pct,
       coalesce(sum(penalty_t_per_day), 0) AS penalty_t_per_day
FROM (VALUES ('crit'), ('watch'), ('good'), ('all')) AS groups(label)
LEFT JOIN (SELECT * FROM ship_cards JOIN ship_advice USING (ship_id)) c ON label IN (c.status, 'all')
GROUP BY label
