street, weather_main, weather_description, temperature::FLOAT AS temperature,
feels_like_temperature::FLOAT AS feels_like_temperature, temp_min::FLOAT AS temp_min, temp_max::FLOAT AS temp_max,
pressure, humidity, wind_speed, wind_deg, execution_time, humidity_level, thermal_comfort, wind_direction,
humidex::FLOAT AS humidex, heat_index::FLOAT AS heat_index, execution_hour
