-- Every distinct text in a report's day or measurement cells that is a number, with its value.
SELECT DISTINCT cell, try_cast(cell AS DOUBLE) AS number
FROM (
    SELECT unnest([*COLUMNS(* EXCLUDE (report_id, source_file, received_at, ship_id, voyage))]) AS cell
    FROM noon_reports
)
WHERE regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
  AND isfinite(try_cast(cell AS DOUBLE))
