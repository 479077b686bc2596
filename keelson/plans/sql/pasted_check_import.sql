WITH lines AS (
    SELECT batch_id, tolerance_pct, generate_subscripts(string_split(pasted_text, chr(10)), 1)::INTEGER AS line_no,
           string_split(unnest(string_split(pasted_text, chr(10))), ',') AS untrimmed
    FROM pasted_checks
), figures AS (
    SELECT *, list_transform(untrimmed, lambda field: regexp_replace(field, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS fields,
           list_transform(
               list_transform(fields, lambda field:
                   try_cast(regexp_extract(field, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE)),
               lambda number: CASE WHEN isfinite(number) THEN number END) AS numbers,
           50 + (numbers[4] - 14) * 3.2 AS baseline
    FROM lines WHERE len(untrimmed) >= 4
)
SELECT batch_id, line_no, fields[1] AS ship_name, numbers[2] / nullif(numbers[3], 0) * 24 AS system_foc,
       numbers[5] AS manual_foc, (system_foc - baseline) / nullif(baseline, 0) * 100 AS diff_pct,
       (manual_foc - system_foc) / nullif(system_foc, 0) * 100 AS gap_pct,
       coalesce(abs(gap_pct) <= CASE WHEN isfinite(tolerance_pct) THEN tolerance_pct ELSE 2 END, false) AS agree
FROM figures
