WITH marked AS (
    SELECT *, execution_time - lag(execution_time) OVER in_order > INTERVAL 30 MINUTE AS starts
    FROM {accepted_traffic}
    WHERE score >= 80
    WINDOW in_order AS (PARTITION BY street ORDER BY execution_time, seq)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY street ORDER BY execution_time, seq) AS alert FROM marked
)
SELECT street, min(execution_time) AS start_time, max(execution_time) AS end_time, count(*) AS messages,
       max(score) AS peak_score
FROM numbered
GROUP BY street, alert
