WITH weather AS (
    SELECT street, max(execution_time) AS weather_time, arg_max_null(t, execution_time)::FLOAT AS temperature,
           count(DISTINCT period_start) AS periods
    FROM {live_weather_rows}
    GROUP BY ALL
), traffic AS (
    SELECT street, count(*) FILTER (execution_time >= newest - INTERVAL 10 MINUTE) AS recent,
           sum(list_sum([{vehicles}])) AS total, avg(car) AS mean_car, count(DISTINCT period_start) AS periods
    FROM (SELECT *, max(execution_time) OVER () AS newest FROM {live_traffic_rows})
    GROUP BY ALL
)
SELECT street, display_name, weather_time, temperature, coalesce(recent, 0) AS recent_rows,
       coalesce(total, 0)::BIGINT AS vehicle_total, mean_car,
       coalesce(weather.periods, 0) AS weather_periods, coalesce(traffic.periods, 0) AS traffic_periods
FROM sites LEFT JOIN weather USING (street) LEFT JOIN traffic USING (street)
