WITH numbered AS (
    SELECT ship_id, day, sea_water_temp AS reading, row_number() OVER (PARTITION BY ship_id ORDER BY day) AS place
    FROM noon_parse
), known AS (
    SELECT * FROM numbered WHERE reading IS NOT NULL
), filled AS (
    SELECT n.ship_id, n.day, n.reading IS NULL AS swt_imputed,
           CASE WHEN n.reading IS NOT NULL THEN n.reading
                WHEN least(n.place - b.place, a.place - n.place) <= 45
                THEN coalesce(b.reading + (a.reading - b.reading) * (n.day - b.day) / (a.day - b.day),
                              b.reading, a.reading)
           END AS reading
    FROM numbered n
    ASOF LEFT JOIN known b ON n.ship_id = b.ship_id AND n.day > b.day
    ASOF LEFT JOIN known a ON n.ship_id = a.ship_id AND n.day < a.day
)
SELECT ship_id, day, coalesce(reading, median(reading) OVER (PARTITION BY ship_id)) AS sea_water_temp, swt_imputed
FROM filled
