WITH skies AS (SELECT street, hour_start, bool_or(is_wet) AS wet FROM {weather_rows} GROUP BY ALL)
SELECT street, part_of_day, vehicle,
       count(counted) FILTER (wet) AS wet_rows, count(counted) FILTER (NOT wet) AS dry_rows,
       avg(counted) FILTER (wet) AS wet_mean, avg(counted) FILTER (NOT wet) AS dry_mean,
       wet_mean / nullif(dry_mean, 0) AS ratio
FROM (SELECT *, {each_vehicle} FROM {traffic_rows}) JOIN skies USING (street, hour_start)
WHERE wet IS NOT NULL
GROUP BY street, part_of_day, vehicle
