WITH times AS (
    SELECT 'traffic' AS feed, street, execution_time FROM {traffic_rows}
    UNION
    SELECT 'weather', street, execution_time FROM {weather_rows}
), gaps AS (
    SELECT feed, street, lag(execution_time) OVER (PARTITION BY feed, street ORDER BY execution_time) AS last_before,
           execution_time AS first_after, date_diff('second', last_before, first_after) AS gap_seconds
    FROM times
    QUALIFY last_before IS NOT NULL
), paces AS (
    SELECT feed, street, list(gap_seconds ORDER BY gap_seconds)[(count(*) + 1) // 2] AS usual_seconds
    FROM gaps
    GROUP BY feed, street
)
SELECT * FROM gaps JOIN paces USING (feed, street) WHERE gap_seconds > greatest(600, 3 * usual_seconds)
