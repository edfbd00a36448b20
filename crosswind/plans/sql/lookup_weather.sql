SELECT * FROM {polled_weather}
