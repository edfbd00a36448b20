SELECT street, bool_or(source = 'sites') AS listed,
       count(*) FILTER (source = 'traffic') AS traffic_rows,
       count(*) FILTER (source = 'weather') AS weather_rows,
       count(DISTINCT hour_start) FILTER (source = 'traffic') AS traffic_hours,
       count(DISTINCT hour_start) FILTER (source = 'weather') AS weather_hours,
       traffic_hours + weather_hours - count(DISTINCT hour_start) AS shared_hours,
       max(execution_time) FILTER (source = 'traffic') AS last_traffic,
       max(execution_time) FILTER (source = 'weather') AS last_weather
FROM (
    SELECT 'traffic' AS source, street, hour_start, execution_time FROM {traffic_rows}
    UNION ALL
    SELECT 'weather', street, hour_start, execution_time FROM {weather_rows}
    UNION ALL
    SELECT 'sites', street, NULL, NULL FROM sites
)
GROUP BY street
