SELECT street, {weather_measures}, part_of_day, day_of_week, day, month, year FROM {weather_rows} GROUP BY ALL
