WITH entries AS (
    SELECT * EXCLUDE (event_day),
           CASE WHEN regexp_full_match(event_day, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(trunc(try_cast(event_day AS DOUBLE)) AS INTEGER)
                WHEN event_day IS NULL AND regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN (try_cast(event_date AS DATE) - DATE '2021-01-01')::INTEGER
           END AS day,
           list_filter(
               list_transform(string_split(lower(coalesce(hull_fouling_type, '')), ','),
                              lambda item: regexp_replace(item, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')),
               lambda item: item <> '') AS fouling_types
    FROM maintenance_events
)
SELECT event_id, ship_id, event_type, day AS event_day, propeller_condition, fouling_types,
       coalesce(list_sum(list_transform(fouling_types,
           lambda item: list_position(['slime', 'algae', 'barnacle', 'calcium', 'tubeworm'], item))), 0)::INTEGER
           AS fouling_severity,
       regexp_matches(lower(coalesce(hull_fouling_type, '')), 'barnacle|calcium|tubeworm')::INTEGER AS had_hard_fouling
FROM entries
WHERE ship_id IS NOT NULL AND day IS NOT NULL
