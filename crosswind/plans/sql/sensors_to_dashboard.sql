WITH frames AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, execution_time) AS period_start FROM {counted_frames} WHERE {has_key}
), calls AS (
    SELECT call_id AS seq, street, date_trunc('second', fetched_at) AS execution_time,
           time_bucket(INTERVAL 6 HOUR, execution_time) AS period_start, n[1]::FLOAT::DOUBLE - 273.15 AS t
    FROM (SELECT {response_columns} FROM weather_responses)
    WHERE is_usable AND {has_key}
), traffic AS (
    SELECT street, count(*) FILTER (execution_time >= TIMESTAMP '2025-01-08 23:50:00') AS recent,
           sum(list_sum([{vehicles}])) AS total, avg(car) AS mean_car
    FROM (FROM frames QUALIFY {last_write})
    GROUP BY ALL
), weather AS (
    SELECT street, max(execution_time) AS weather_time, arg_max_null(t, execution_time)::FLOAT AS temperature
    FROM (FROM calls QUALIFY {last_write})
    GROUP BY ALL
), peaks AS (
    SELECT street, max(cars)::FLOAT AS peak_car, max(degrees)::FLOAT AS peak_temperature
    FROM (
        SELECT street, period_start, avg(car) AS cars, avg(t) AS degrees
        FROM (FROM frames UNION ALL BY NAME FROM calls)
        WHERE period_start::DATE = DATE '2025-01-08'
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT street, weather_time, temperature, coalesce(recent, 0) AS recent_rows,
       coalesce(total, 0)::BIGINT AS vehicle_total, mean_car, peak_car, peak_temperature
FROM sites LEFT JOIN weather USING (street) LEFT JOIN traffic USING (street) LEFT JOIN peaks USING (street)
