SELECT ship_id, day,
       wind_speed * cos(wind_direction * 2 * pi() / 16) AS wind_head,
       wind_speed * sin(wind_direction * 2 * pi() / 16) AS wind_beam,
       sea_height * cos(sea_direction * 2 * pi() / 16) AS sea_head,
       sea_height * sin(sea_direction * 2 * pi() / 16) AS sea_beam,
       swell_height * cos(swell_direction * 2 * pi() / 16) AS swell_head,
       swell_height * sin(swell_direction * 2 * pi() / 16) AS swell_beam
FROM noon_parse
