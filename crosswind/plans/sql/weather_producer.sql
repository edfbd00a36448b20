SELECT street, main, description, n[1] AS temp, n[2] AS feels_like, n[3] AS temp_min, n[4] AS temp_max,
       n[5] AS pressure, n[6] AS humidity, n[7] AS wind_speed, n[8] AS wind_deg,
       date_trunc('second', fetched_at) AS execution_time
FROM (SELECT {response_columns} FROM weather_responses)
WHERE is_usable
