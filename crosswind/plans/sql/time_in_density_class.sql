WITH holds AS (
    SELECT *, least(lead(execution_time) OVER in_order, execution_time + INTERVAL 30 MINUTE) AS held_until
    FROM {live_scores}
    WINDOW in_order AS (PARTITION BY street ORDER BY execution_time)
), shares AS (
    SELECT *, date_diff('second', greatest(execution_time, reading_date), least(held_until, reading_date + 1)) AS held
    FROM (SELECT *, unnest([rollup_date, rollup_date + 1]) AS reading_date FROM holds)
)
SELECT street, reading_date,
       coalesce(sum(held) FILTER (traffic_density = 'low'), 0)::BIGINT AS low_seconds,
       coalesce(sum(held) FILTER (traffic_density = 'medium'), 0)::BIGINT AS medium_seconds,
       coalesce(sum(held) FILTER (traffic_density = 'high'), 0)::BIGINT AS high_seconds,
       sum(score * held) / sum(held) AS weighted_score
FROM shares
WHERE held > 0
GROUP BY ALL
