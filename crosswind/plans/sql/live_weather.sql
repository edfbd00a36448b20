SELECT {live_weather_columns} FROM {live_weather_rows}
