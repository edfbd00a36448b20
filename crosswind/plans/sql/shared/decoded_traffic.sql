(
    SELECT * EXCLUDE (doc, n), n[1] AS bicycle, n[2] AS car, n[3] AS motorcycle, n[4] AS bus, n[5] AS truck,
           n[6] AS traffic_light, n[7] AS stop_sign, list_count(n) < 7 AS is_incomplete
    FROM (
        SELECT *, list_transform(
            json_extract(doc, ['bicycle', 'car', 'motorcycle', 'bus', 'truck', 'traffic light', 'stop sign']),
            lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN try_cast(v::VARCHAR AS INT) END
        ) AS n
        FROM (SELECT {message_columns} FROM traffic_messages)
    )
)
