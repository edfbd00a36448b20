WITH readings AS (
    SELECT 'traffic' AS feed, street, execution_time FROM traffic_readings
    UNION ALL
    SELECT 'weather', street, execution_time FROM weather_readings
), watched AS (
    SELECT street, unnest(['traffic', 'weather']) AS feed, TIMESTAMP '2025-01-05 23:59:58' AS as_of FROM sites
)
SELECT street, feed, as_of, max(execution_time) AS last_time, date_diff('second', last_time, as_of) AS age_seconds,
       count(DISTINCT execution_time) FILTER (execution_time >= as_of - INTERVAL 10 MINUTE) AS recent_rows,
       CASE WHEN recent_rows > 0 THEN 'live' WHEN last_time IS NULL THEN 'never' ELSE 'stale' END AS status
FROM watched LEFT JOIN readings USING (street, feed)
GROUP BY street, feed, as_of
