SELECT street, wind_direction, count(*) AS observations, count(*) / sum(count(*)) OVER (PARTITION BY street) AS share,
       avg(wind_speed) AS avg_wind_speed, max(wind_speed)::DOUBLE AS max_wind_speed
FROM {weather_rows}
WHERE wind_deg IS NOT NULL
GROUP BY street, wind_direction
