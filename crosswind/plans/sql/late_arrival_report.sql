WITH lags AS (
    SELECT *, date_diff('second', execution_time, date_trunc('second', received_at)) AS seconds
    FROM (
        SELECT 'traffic' AS feed, street, rollup_date, execution_time, received_at FROM {accepted_traffic}
        UNION ALL
        SELECT 'weather', street, rollup_date, execution_time, received_at FROM {accepted_weather}
    )
)
SELECT feed, street, rollup_date AS reading_date, count(*) AS messages, count(*) FILTER (seconds < 0) AS ahead,
       count(*) FILTER (received_at >= rollup_date + INTERVAL 1 DAY) AS missed_by_daily_run,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_lag,
       list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_lag,
       max(seconds) AS max_lag
FROM lags
GROUP BY feed, street, rollup_date
