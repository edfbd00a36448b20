SELECT street, execution_time, {vehicles}
FROM {live_traffic_rows}
QUALIFY execution_time >= max(execution_time) OVER () - INTERVAL 10 MINUTE
