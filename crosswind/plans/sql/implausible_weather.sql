WITH checked AS (
    SELECT *, unnest(['temperature', 'pressure', 'humidity', 'wind_speed']) AS measure,
           unnest([t, pressure, humidity, wind_speed]) AS value,
           unnest([-90, 850, 0, 0]) AS lowest, unnest([60, 1100, 100, 120]) AS highest
    FROM {weather_rows}
)
SELECT street, rollup_date, part_of_day, measure, count(value) AS observations,
       count(*) FILTER (value < lowest OR value > highest) AS implausible, avg(value) AS stored_mean,
       avg(value) FILTER (value BETWEEN lowest AND highest) AS plausible_mean
FROM checked
GROUP BY ALL
HAVING implausible > 0
