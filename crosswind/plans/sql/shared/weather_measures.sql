avg(COLUMNS('^((feels_like_)?temperature|humidity|pressure|wind_speed|humidex|heat_index)$'))::FLOAT AS "avg_\1",
max(COLUMNS('^(temperature|humidity|pressure|wind_speed|humidex|heat_index)$'))::FLOAT AS "max_\1",
min(COLUMNS('^(temperature|humidity|pressure|wind_speed|humidex|heat_index)$'))::FLOAT AS "min_\1"
