* REPLACE (
    temperature::DOUBLE - 273.15 AS temperature,
    feels_like_temperature::DOUBLE - 273.15 AS feels_like_temperature,
    temp_min::DOUBLE - 273.15 AS temp_min,
    temp_max::DOUBLE - 273.15 AS temp_max
),
temperature::DOUBLE - 273.15 AS t,
humidity::DOUBLE AS h,
1.8 * t + 32 AS f,
CASE WHEN h < 30 THEN 'low' WHEN h < 70 THEN 'medium' ELSE 'high' END AS humidity_level,
CASE WHEN t < 20 THEN 'cold' WHEN t < 30 THEN 'comfortable' ELSE 'hot' END AS thermal_comfort,
CASE WHEN wind_deg <= 22.5 THEN 'N' WHEN wind_deg <= 67.5 THEN 'NE' WHEN wind_deg <= 112.5 THEN 'E'
     WHEN wind_deg <= 157.5 THEN 'SE' WHEN wind_deg <= 202.5 THEN 'S' WHEN wind_deg <= 247.5 THEN 'SW'
     WHEN wind_deg <= 292.5 THEN 'W' WHEN wind_deg <= 337.5 THEN 'NW' ELSE 'N' END AS wind_direction,
t + 0.5555 * (6.11 * exp(5417.753 * (1 / 273.15e0 - 1 / (273.15 + (100 - h / 100) / 5))) - 10) AS humidex,
(-42.379 + 2.04901523 * f + 10.14333127 * h - 0.22475541 * f * h - 0.00683783 * f * f - 0.05481717 * h * h
    + 0.00122874 * f * f * h + 0.00085282 * f * h * h - 0.00000199 * f * f * h * h - 32) / 1.8 AS heat_index,
lower(trim(weather_main, ' ')) IN ('rain', 'drizzle', 'thunderstorm') AS is_wet,
{time_columns}
