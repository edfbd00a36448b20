SELECT street, weather_main, weather_description, temperature, feels_like_temperature, temp_min, temp_max,
       pressure, humidity, wind_speed, wind_deg, execution_time, humidity_level, thermal_comfort, wind_direction,
       humidex, heat_index, part_of_day, day_of_week, day, month, year, time_of_day
FROM {accepted_weather}
WHERE rollup_date = DATE '2025-01-06'
