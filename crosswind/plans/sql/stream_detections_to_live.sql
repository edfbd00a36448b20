SELECT {traffic_reading}, traffic_density, execution_hour
FROM (SELECT {traffic_columns} FROM {counted_frames} WHERE {has_key})
QUALIFY {last_write}
