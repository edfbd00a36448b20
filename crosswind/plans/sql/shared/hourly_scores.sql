(SELECT street, hour_start, avg(score) AS mean_score FROM {scored_rows} GROUP BY ALL)
