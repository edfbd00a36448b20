WITH points AS (
    SELECT street, execution_time AS taken, t FROM {live_weather_rows} WHERE t IS NOT NULL
), hours AS (
    SELECT street, unnest(generate_series(date_trunc('hour', min(taken)), max(taken), INTERVAL 1 HOUR)) AS hour_start
    FROM points
    GROUP BY street
)
SELECT h.street, hour_start,
       CASE WHEN a.taken = hour_start THEN a.t
            WHEN b.taken - a.taken <= INTERVAL 6 HOUR
            THEN a.t + (b.t - a.t) * epoch(hour_start - a.taken) / epoch(b.taken - a.taken) END AS temperature,
       CASE WHEN a.taken = hour_start THEN 'observed'
            WHEN b.taken - a.taken <= INTERVAL 6 HOUR THEN 'interpolated' ELSE 'missing' END AS origin
FROM hours h
ASOF JOIN points a ON h.street = a.street AND h.hour_start >= a.taken
ASOF JOIN points b ON h.street = b.street AND h.hour_start <= b.taken
