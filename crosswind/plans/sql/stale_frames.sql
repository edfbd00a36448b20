WITH marked AS (
    SELECT *, coalesce(file_bytes = lag(file_bytes) OVER in_order, false) AS stale
    FROM {frames}
    WINDOW in_order AS (PARTITION BY street ORDER BY modified_at, file_path)
)
SELECT file_path, street, stale,
       last_value(CASE WHEN NOT stale THEN file_path END IGNORE NULLS)
           OVER (PARTITION BY street ORDER BY modified_at, file_path) AS fresh_path
FROM marked
