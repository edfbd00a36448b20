SELECT street, execution_time, score, count(*) OVER ten AS readings_10m, avg(score) OVER ten AS mean_10m,
       avg(score) OVER sixty AS mean_60m, max(score) OVER sixty AS max_60m
FROM {live_scores}
WINDOW ten AS (PARTITION BY street ORDER BY execution_time RANGE INTERVAL 10 MINUTE PRECEDING),
       sixty AS (PARTITION BY street ORDER BY execution_time RANGE INTERVAL 60 MINUTE PRECEDING)
