WITH edits AS (
    SELECT edit_id, edit_kind, ship_type, row_number() OVER (ORDER BY edited_at, edit_id) AS turn,
           upper(regexp_replace(ship_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS ship_id,
           CASE WHEN isfinite(threshold_pct) THEN nullif(threshold_pct, 0) END AS new_limit
    FROM ship_edits
), members AS (
    SELECT ship_id, ship_type, threshold_pct, false AS is_new, NULL::BIGINT AS edit_id, 0 AS turn FROM ships
    UNION ALL
    SELECT ship_id, coalesce(ship_type, 'W1'), coalesce(new_limit, CASE WHEN ship_type = 'W2' THEN 7 ELSE 8 END),
           true, edit_id, turn
    FROM edits ANTI JOIN ships USING (ship_id)
    WHERE edit_kind = 'add' AND ship_id <> ''
    QUALIFY turn = min(turn) OVER (PARTITION BY ship_id)
)
SELECT m.ship_id, m.ship_type, coalesce(new_limit, m.threshold_pct) AS threshold_pct, is_new,
       coalesce(e.edit_id, m.edit_id) AS last_edit_id
FROM members m
LEFT JOIN edits e ON e.ship_id = m.ship_id AND e.turn > m.turn AND edit_kind = 'set_threshold' AND new_limit IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY m.ship_id ORDER BY e.turn DESC) = 1
