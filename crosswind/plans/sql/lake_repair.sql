WITH lake AS (SELECT *, row_number() OVER (PARTITION BY seq) = 1 AS stays FROM {weather_rows})
SELECT rollup_date AS lake_date, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
       count(DISTINCT street) FILTER (NOT stays) AS streets_affected,
       avg(h) AS avg_humidity_before, avg(h) FILTER (stays) AS avg_humidity_after
FROM lake
GROUP BY ALL
