WITH trials AS (
    SELECT frame_id, street, threshold_pct, {box_counts}
    FROM (
        SELECT *, threshold_pct / 100e0 AS threshold
        FROM (SELECT *, unnest([5, 10, 15, 25, 40, 60]) AS threshold_pct FROM {boxes})
    )
    GROUP BY ALL
), classed AS (
    SELECT *, {density_class} AS density,
           max({density_class}) FILTER (threshold_pct = 15) OVER (PARTITION BY frame_id) AS usual
    FROM trials
)
SELECT street, threshold_pct, count(*) AS frames, avg(bicycle + car + motorcycle + bus + truck) AS vehicles_per_frame,
       count(*) FILTER (density = 'high') AS high_frames, count(*) FILTER (density <> usual) AS changed_frames
FROM classed
WHERE street IS NOT NULL
GROUP BY ALL
