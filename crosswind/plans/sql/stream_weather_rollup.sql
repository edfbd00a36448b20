SELECT street, rollup_date, part_of_day, count(*) AS observations, avg(t) AS avg_temperature,
       max(t) AS max_temperature, min(t) AS min_temperature, avg(h) AS avg_humidity, avg(wind_speed) AS avg_wind_speed
FROM {accepted_weather}
GROUP BY ALL
