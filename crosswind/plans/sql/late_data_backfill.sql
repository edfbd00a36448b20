SELECT street, rollup_date, part_of_day, count(*) FILTER (is_late) AS late_rows, count(*) AS observations,
       {vehicle_means}
FROM (
    SELECT *, false AS is_late FROM {traffic_rows}
    UNION ALL BY NAME
    SELECT *, true AS is_late FROM {accepted_traffic} WHERE rollup_date < DATE '2025-01-06'
)
GROUP BY ALL
HAVING late_rows > 0
