WITH hours AS (
    SELECT street, rollup_date, execution_hour, avg(score) AS mean, sum(score) AS total, count(*) AS n
    FROM {scored_rows}
    GROUP BY ALL
)
SELECT street, rollup_date AS reading_date, first(execution_hour ORDER BY mean DESC, execution_hour) AS peak_hour,
       max(mean) AS peak_score, sum(total) / sum(n) AS day_score, peak_score / nullif(day_score, 0) AS peak_ratio,
       count(*)::INT AS hours_observed
FROM hours
GROUP BY street, rollup_date
