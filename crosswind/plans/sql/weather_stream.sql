SELECT {live_weather_columns} FROM {accepted_weather} QUALIFY {last_write}
