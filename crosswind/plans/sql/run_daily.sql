WITH traffic AS (
    SELECT street, rollup_date, part_of_day, {traffic_measures} FROM {accepted_traffic} GROUP BY ALL
), weather AS (
    SELECT street, rollup_date, part_of_day, {weather_measures} FROM {accepted_weather} GROUP BY ALL
)
SELECT street, rollup_date, part_of_day, COLUMNS('_per_observation$'), max_motorcycle_count,
       avg_temperature, max_temperature, avg_humidity
FROM traffic FULL JOIN weather USING (street, rollup_date, part_of_day)
WHERE rollup_date IN (DATE '2025-01-06', DATE '2025-01-07')
