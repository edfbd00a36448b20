WITH hot AS (SELECT street, hour_start, max(heat_index) AS felt FROM {weather_rows} WHERE t >= 30 GROUP BY ALL)
SELECT street, hour_start::DATE AS reading_date, count(DISTINCT hour_start)::INT AS hot_hours,
       max(felt) AS max_heat_index, avg(bicycle::BIGINT + motorcycle) AS riders_per_observation,
       count(bicycle::BIGINT + motorcycle) AS traffic_rows
FROM hot LEFT JOIN {traffic_rows} USING (street, hour_start)
GROUP BY ALL
