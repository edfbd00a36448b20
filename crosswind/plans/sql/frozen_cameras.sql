WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY street ORDER BY execution_time)
            - row_number() OVER (PARTITION BY street, {vehicles} ORDER BY execution_time) AS run
    FROM {live_traffic_rows}
)
SELECT street, min(execution_time) AS start_time, max(execution_time) AS end_time, count(*) AS readings, {vehicles}
FROM numbered
WHERE list_count([{vehicles}]) = 5 AND [{vehicles}] <> [0, 0, 0, 0, 0]
GROUP BY street, run, {vehicles}
HAVING count(*) >= 5
