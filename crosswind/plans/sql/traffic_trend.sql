SELECT {trend_columns}, {vehicle_means} FROM {traffic_rows} GROUP BY street, rollup_date, part_of_day
