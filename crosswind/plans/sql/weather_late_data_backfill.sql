SELECT street, rollup_date, part_of_day, count(*) FILTER (is_late) AS late_rows, count(*) AS observations,
       {weather_measures}
FROM (
    SELECT *, false AS is_late FROM {weather_rows}
    UNION ALL BY NAME
    SELECT *, true AS is_late FROM {accepted_weather} WHERE rollup_date < DATE '2025-01-06'
)
GROUP BY ALL
HAVING late_rows > 0
