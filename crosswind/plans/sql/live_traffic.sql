SELECT street, execution_time, {vehicles} FROM {live_traffic_rows}
