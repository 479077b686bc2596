SELECT ship_id, current_pct, days_clean,
       CASE WHEN current_pct >= 11.95 THEN 'severe' WHEN current_pct >= 7.95 THEN 'warning' ELSE 'good' END AS band,
       CASE WHEN source = 'iso' THEN rationale END AS note,
       printf('Speed loss of %s is %s%%', ship_id, shown) AS subject,
       concat_ws(chr(10), printf('Ship %s has a speed loss of %s%% (%s).', ship_id, shown, band),
                 printf('Its hull was last cleaned %d days ago.', days_clean), 'Note: ' || note) AS message
FROM (SELECT *, round(current_pct::DECIMAL(30, 12), 1)::VARCHAR AS shown FROM ship_cards)
LEFT JOIN drydock_recommendation USING (ship_id)
WHERE current_pct >= threshold_pct
