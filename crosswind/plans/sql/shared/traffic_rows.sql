(SELECT {traffic_columns} FROM traffic_readings WHERE {has_key})
