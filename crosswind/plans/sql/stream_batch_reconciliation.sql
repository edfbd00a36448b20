WITH marked AS (
    SELECT *, {last_write} AS is_live,
           count(DISTINCT [{vehicles}]::VARCHAR) OVER (PARTITION BY street, execution_time) > 1 AS conflicting
    FROM {accepted_traffic}
)
SELECT street, rollup_date AS reading_date, count(*) AS lake_rows, count(*) FILTER (is_live) AS live_rows,
       count(*) FILTER (is_live AND conflicting) AS conflicting_times,
       avg(score) AS lake_mean_score, avg(score) FILTER (is_live) AS live_mean_score
FROM marked
GROUP BY ALL
