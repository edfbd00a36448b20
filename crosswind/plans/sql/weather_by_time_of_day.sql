WITH usual AS (
    SELECT street, execution_hour, lower(trim(weather_main, ' ')) AS usual_condition
    FROM {weather_rows}
    WHERE usual_condition <> ''
    GROUP BY street, execution_hour, usual_condition
    QUALIFY row_number() OVER (PARTITION BY street, execution_hour ORDER BY count(*) DESC, usual_condition) = 1
)
SELECT street, execution_hour, count(*) AS observations, avg(t) AS avg_temperature, avg(h) AS avg_humidity,
       avg(wind_speed) AS avg_wind_speed, usual_condition
FROM {weather_rows} LEFT JOIN usual USING (street, execution_hour)
GROUP BY ALL
