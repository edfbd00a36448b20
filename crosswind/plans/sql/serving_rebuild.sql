WITH writes AS (
    SELECT 'traffic' AS feed, false AS is_message, seq, street, execution_time, period_start, car::DOUBLE AS measure
    FROM {traffic_rows}
    UNION ALL SELECT 'traffic', true, seq, street, execution_time, period_start, car FROM {accepted_traffic}
    UNION ALL SELECT 'weather', false, seq, street, execution_time, period_start, t FROM {weather_rows}
    UNION ALL SELECT 'weather', true, seq, street, execution_time, period_start, t FROM {accepted_weather}
), served AS (
    SELECT 'stream_' || feed || '_table' AS table_name, street, period_start, measure::FLOAT AS measure
    FROM writes
    QUALIFY row_number() OVER (PARTITION BY feed, street, execution_time ORDER BY is_message DESC, seq DESC) = 1
    UNION ALL
    SELECT 'batch_' || feed || '_table', street, period_start, avg(measure)::FLOAT
    FROM writes WHERE NOT is_message GROUP BY ALL
)
SELECT table_name, street, period_start::DATE AS reading_date, count(*) AS stored_rows, avg(measure) AS mean_value
FROM served
GROUP BY ALL
