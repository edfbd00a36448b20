WITH means AS (
    SELECT street, hour_start, unnest(['temperature', 'humidity', 'pressure', 'wind_speed']) AS measure,
           unnest([avg(t), avg(h), avg(pressure), avg(wind_speed)]) AS mean
    FROM {weather_rows}
    GROUP BY street, hour_start
)
SELECT street, measure, count(*) AS hours,
       CASE WHEN hours >= 24 AND count(DISTINCT mean) > 1 AND count(DISTINCT mean_score) > 1
            THEN corr(mean_score, mean) END AS correlation
FROM means JOIN {hourly_scores} USING (street, hour_start)
WHERE mean IS NOT NULL
GROUP BY street, measure
