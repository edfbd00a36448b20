(
    WITH polls AS (
        SELECT *, unnest(range(TIMESTAMP '2025-01-08', TIMESTAMP '2025-01-09', INTERVAL 1 HOUR)) AS polled_at FROM sites
    )
    SELECT p.street, polled_at, http_status, CASE WHEN http_status = 200 THEN response_body END AS response_body
    FROM polls p LEFT JOIN weather_responses r ON p.lat = r.lat AND p.lon = r.lon AND r.fetched_at <= p.polled_at
    QUALIFY row_number() OVER (PARTITION BY p.street, polled_at ORDER BY fetched_at DESC, call_id DESC) = 1
)
