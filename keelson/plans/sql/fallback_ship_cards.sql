SELECT ship_id, ship_type, source, CASE WHEN count(DISTINCT source) OVER () = 1 THEN source ELSE 'mixed' END
           AS fleet_mode,
       * EXCLUDE (ship_id, ship_type, source), row_number() OVER (ORDER BY current_pct DESC, ship_id) AS severity_rank
FROM (
    SELECT * FROM possible_cards WHERE source <> 'iso'
    QUALIFY row_number() OVER (PARTITION BY ship_id ORDER BY source = 'derived') = 1
)
