WITH restated AS (
    SELECT *, t - (100 - h) / 5 AS dew_point,
           t + 0.5555 * (6.11 * exp(5417.753 * (1 / 273.15e0 - 1 / (273.15 + dew_point))) - 10) AS restated_humidex
    FROM {weather_rows}
    WHERE dew_point > -273.15 AND (100 - h / 100) / 5 > -273.15
)
SELECT street, rollup_date, part_of_day, count(*) AS observations, avg(humidex) AS avg_humidex,
       avg(restated_humidex) AS avg_restated, max(abs(humidex - restated_humidex)) AS max_difference
FROM restated
GROUP BY ALL
