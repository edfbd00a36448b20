(SELECT * FROM {traffic_rows} WHERE score IS NOT NULL)
