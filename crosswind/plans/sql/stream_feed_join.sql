WITH traffic AS (
    SELECT street, hour_start, count(*) AS n, avg(score) AS mean_score FROM {accepted_traffic} GROUP BY ALL
), weather AS (
    SELECT street, hour_start, count(*) AS n, avg(t) AS avg_temperature, avg(h) AS avg_humidity
    FROM {accepted_weather}
    GROUP BY ALL
)
SELECT street, hour_start, coalesce(traffic.n, 0) AS traffic_rows, coalesce(weather.n, 0) AS weather_rows,
       mean_score, avg_temperature, avg_humidity
FROM traffic FULL JOIN weather USING (street, hour_start)
