SELECT floor(lat * 100)::INT AS grid_y, floor(lon * 100)::INT AS grid_x, rollup_date, part_of_day,
       count(*) AS streets, sum(n)::BIGINT AS observations, avg(mean) AS mean_score, max(peak) AS max_score
FROM (
    SELECT street, rollup_date, part_of_day, count(*) AS n, avg(score) AS mean, max(score) AS peak
    FROM {scored_rows}
    GROUP BY ALL
) JOIN sites USING (street)
WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY ALL
