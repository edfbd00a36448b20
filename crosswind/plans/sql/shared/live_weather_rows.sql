(SELECT * FROM {weather_rows} QUALIFY {last_write})
