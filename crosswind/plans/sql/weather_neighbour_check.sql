WITH means AS (
    SELECT street, hour_start, avg(temperature) - 273.15 AS temperature
    FROM (SELECT *, {time_columns} FROM weather_readings WHERE {has_key}) JOIN sites USING (street)
    WHERE temperature IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY street, hour_start
)
SELECT a.*, count(b.temperature) AS neighbours, median(b.temperature) AS neighbour_temperature,
       neighbours >= 3 AND abs(a.temperature - neighbour_temperature) > 4 AS suspect
FROM means a
LEFT JOIN (SELECT * FROM {site_distances} WHERE km <= 2) d ON d.street = a.street
LEFT JOIN means b ON b.street = d.neighbour AND b.hour_start = a.hour_start
GROUP BY a.street, a.hour_start, a.temperature
