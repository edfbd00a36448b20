SELECT street, main AS weather_main, description AS weather_description, n[1] AS temperature,
       n[2] AS feels_like_temperature, n[3] AS temp_min, n[4] AS temp_max, n[5] AS pressure, n[6] AS humidity,
       n[7] AS wind_speed, n[8] AS wind_deg, polled_at AS execution_time
FROM (SELECT {response_columns} FROM {polled_weather})
WHERE is_usable
