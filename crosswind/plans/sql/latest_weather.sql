-- printf rounds the exact binary value, ties to even.
SELECT street, execution_time,
       CASE WHEN weather_description = '' THEN '' ELSE array_to_string(list_transform(
           regexp_extract_all(weather_description, '\pL[\pL\pM]*|\PL+'), lambda run: upper(run[1]) || lower(run[2:])
       ), '') END AS description,
       printf('%.2f', t::FLOAT::DOUBLE)::DOUBLE AS temperature,
       h AS humidity,
       wind_direction,
       printf('%.1f', wind_speed::DOUBLE)::DOUBLE AS wind_speed,
       printf('%.2f', pressure::DOUBLE)::DOUBLE AS pressure,
       printf('%.2f', humidex::FLOAT::DOUBLE)::DOUBLE AS humidex,
       printf('%.2f', heat_index::FLOAT::DOUBLE)::DOUBLE AS heat_index
FROM {weather_rows}
QUALIFY row_number() OVER (PARTITION BY street ORDER BY execution_time DESC, seq DESC) = 1
