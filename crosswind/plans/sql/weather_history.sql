SELECT street, display_name, rollup_date, part_of_day, day_of_week, {weather_measures}
FROM {weather_rows} JOIN sites USING (street)
GROUP BY ALL
