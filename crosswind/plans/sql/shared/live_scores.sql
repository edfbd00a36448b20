(SELECT * FROM {live_traffic_rows} WHERE score IS NOT NULL)
