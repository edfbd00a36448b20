SELECT *, total / nullif(sum(total) OVER (PARTITION BY street), 0) AS share
FROM (
    SELECT street, vehicle, coalesce(sum(counted), 0)::BIGINT AS total
    FROM (SELECT street, {each_vehicle} FROM {live_traffic_rows})
    GROUP BY ALL
)
