SELECT street, execution_time, period_start, score,
       row_number() OVER (PARTITION BY street, period_start ORDER BY execution_time) = 1 AS is_first,
       row_number() OVER (PARTITION BY street, period_start ORDER BY execution_time DESC) = 1 AS is_last,
       row_number() OVER (PARTITION BY street, period_start ORDER BY score, execution_time) = 1 AS is_lowest,
       row_number() OVER (PARTITION BY street, period_start ORDER BY score DESC, execution_time) = 1 AS is_highest
FROM {live_scores}
QUALIFY is_first OR is_last OR is_lowest OR is_highest
