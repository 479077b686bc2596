SELECT ship_id, ship_type, source, source AS fleet_mode, * EXCLUDE (ship_id, ship_type, source),
       row_number() OVER (ORDER BY current_pct DESC, ship_id) AS severity_rank
FROM possible_cards WHERE source = 'iso'
UNION ALL
SELECT * FROM fallback_ship_cards WHERE NOT EXISTS (SELECT 1 FROM display_series)
