(SELECT {weather_columns} FROM weather_readings WHERE {has_key})
