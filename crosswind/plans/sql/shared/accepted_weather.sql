(SELECT {weather_columns} FROM {decoded_weather} WHERE {has_key})
