(
    SELECT frame_id AS seq, street, date_trunc('second', captured_at) AS execution_time, {box_counts}
    FROM (SELECT *, 0.15e0 AS threshold FROM {boxes})
    GROUP BY ALL
)
