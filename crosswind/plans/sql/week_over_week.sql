WITH periods AS (SELECT street, rollup_date, part_of_day, avg(score) AS mean_score FROM {scored_rows} GROUP BY ALL)
SELECT a.*, b.mean_score AS previous_score, a.mean_score / nullif(b.mean_score, 0) AS ratio
FROM periods a
LEFT JOIN periods b ON a.street = b.street AND a.part_of_day = b.part_of_day AND a.rollup_date - 7 = b.rollup_date
