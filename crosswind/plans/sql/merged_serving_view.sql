SELECT street, rollup_date, part_of_day, layer, count(*) AS observations, {vehicle_means}
FROM (
    SELECT *, 'batch' AS layer FROM {traffic_rows} WHERE rollup_date < DATE '2025-01-06'
    UNION ALL BY NAME
    SELECT *, 'live' AS layer FROM {accepted_traffic} WHERE rollup_date >= DATE '2025-01-06' QUALIFY {last_write}
)
GROUP BY ALL
