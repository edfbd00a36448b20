SELECT {traffic_reading}, traffic_density, part_of_day, day_of_week, day, month, year, time_of_day
FROM {accepted_traffic}
WHERE rollup_date = DATE '2025-01-06'
