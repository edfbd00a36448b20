SELECT seq, street, weather_main, weather_description, temperature, feels_like_temperature, temp_min, temp_max,
       pressure, humidity, wind_speed, wind_deg, execution_time, reject_reason
FROM {decoded_weather}
