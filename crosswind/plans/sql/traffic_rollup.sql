SELECT street, {traffic_measures}, part_of_day, day_of_week, day, month, year FROM {traffic_rows} GROUP BY ALL
