SELECT * REPLACE (coalesce(day_of_week, 'all') AS day_of_week, coalesce(part_of_day, 'all') AS part_of_day)
FROM (
    SELECT street, day_of_week, part_of_day, count(*) AS observations, count(DISTINCT rollup_date) AS days,
           {vehicle_means}
    FROM {traffic_rows}
    GROUP BY street, CUBE (day_of_week, part_of_day)
)
