WITH tidied AS (
    SELECT *, translate(trim(street, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tidy
    FROM {traffic_rows}
), marked AS (
    SELECT *, street NOT IN (SELECT street FROM sites) AND tidy IN (SELECT street FROM sites) AS moved FROM tidied
)
SELECT street, rollup_date, part_of_day, count(*) AS observations, count(*) FILTER (moved) AS moved_rows,
       count(DISTINCT execution_time) AS live_rows,
       avg(COLUMNS('^(bicycle|car|motorcycle|bus|truck)$'))::FLOAT AS "\1_per_observation"
FROM (SELECT * REPLACE (CASE WHEN moved THEN tidy ELSE street END AS street) FROM marked)
GROUP BY ALL
