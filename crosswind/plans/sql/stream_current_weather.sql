SELECT street, execution_time, weather_main, weather_description, temperature, humidity, wind_speed, thermal_comfort
FROM {accepted_weather}
QUALIFY row_number() OVER (PARTITION BY street ORDER BY execution_time DESC, seq DESC) = 1
