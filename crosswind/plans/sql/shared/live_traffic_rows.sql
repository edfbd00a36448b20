(SELECT * FROM {traffic_rows} QUALIFY {last_write})
