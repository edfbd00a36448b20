execution_time::DATE AS rollup_date,
['night', 'morning', 'afternoon', 'evening'][hour(execution_time) // 6 + 1] AS part_of_day,
time_bucket(INTERVAL 6 HOUR, execution_time) AS period_start,
date_trunc('hour', execution_time) AS hour_start,
hour(execution_time)::INT AS execution_hour,
dayname(execution_time) AS day_of_week,
day(execution_time)::INT AS day,
month(execution_time)::INT AS month,
year(execution_time)::INT AS year,
strftime(execution_time, '%H:%M:%S') AS time_of_day
