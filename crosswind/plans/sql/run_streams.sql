SELECT feed, street, count(*) AS live_rows, min(execution_time) AS first_time, max(execution_time) AS last_time,
       avg(value) AS mean_value
FROM (
    SELECT 'traffic' AS feed, street, execution_time, car::DOUBLE AS value FROM {accepted_traffic} QUALIFY {last_write}
    UNION ALL
    SELECT 'weather', street, execution_time, humidity FROM {accepted_weather} QUALIFY {last_write}
)
GROUP BY ALL
