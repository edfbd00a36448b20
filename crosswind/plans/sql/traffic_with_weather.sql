SELECT street, execution_time, {vehicles}, found.execution_time AS weather_time, found.weather_main AS weather_main,
       found.t AS temperature, found.h AS humidity
FROM (
    SELECT a.*, CASE WHEN a.execution_time - w.execution_time <= INTERVAL 60 MINUTE THEN w END AS found
    FROM {live_traffic_rows} a
    ASOF LEFT JOIN (SELECT street, execution_time, weather_main, t, h FROM {live_weather_rows}) w
        ON a.street = w.street AND a.execution_time >= w.execution_time
)
