WITH marked AS (
    SELECT *, score < 80 OR execution_time - lag(execution_time) OVER in_order > INTERVAL 30 MINUTE AS breaks
    FROM {live_scores}
    WINDOW in_order AS (PARTITION BY street ORDER BY execution_time)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY street ORDER BY execution_time) AS episode FROM marked
)
SELECT street, min(execution_time) AS start_time, max(execution_time) AS end_time,
       date_diff('second', start_time, end_time) AS duration_seconds, count(*) AS readings,
       max(score) AS peak_score, avg(score) AS mean_score
FROM numbered
WHERE score >= 80
GROUP BY street, episode
HAVING count(*) >= 2
