SELECT rollup_date, part_of_day,
       (row_number() OVER (PARTITION BY rollup_date, part_of_day ORDER BY avg(score) DESC, street))::INT AS place,
       street, display_name, avg(score) AS mean_score, count(*) AS observations
FROM {scored_rows} LEFT JOIN sites USING (street)
GROUP BY rollup_date, part_of_day, street, display_name
QUALIFY place <= 10
