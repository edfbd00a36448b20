SELECT {trend_columns}, avg(t) AS avg_temperature, avg(humidex) AS avg_humidex, avg(heat_index) AS avg_heat_index
FROM {weather_rows}
GROUP BY street, rollup_date, part_of_day
