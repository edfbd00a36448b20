SELECT street, time_bucket(INTERVAL 5 MINUTE, execution_time) - to_minutes(back) AS window_start,
       count(*) AS messages, avg(score) AS mean_score, max(score) AS max_score
FROM (SELECT *, unnest([0, 5]) AS back FROM {accepted_traffic})
WHERE received_at <= execution_time + INTERVAL 60 MINUTE
GROUP BY ALL
