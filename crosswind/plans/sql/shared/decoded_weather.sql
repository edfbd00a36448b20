(
    SELECT * EXCLUDE (doc, n), doc ->> '$.main' AS weather_main, doc ->> '$.description' AS weather_description,
           n[1] AS temperature, n[2] AS feels_like_temperature, n[3] AS temp_min, n[4] AS temp_max,
           n[5] AS pressure, n[6] AS humidity, n[7] AS wind_speed, n[8] AS wind_deg,
           list_count(n) < 8 OR weather_main IS NULL OR weather_description IS NULL AS is_incomplete
    FROM (
        SELECT *, list_transform(
            json_extract(
                doc, ['temp', 'feels_like', 'temp_min', 'temp_max', 'pressure', 'humidity', 'wind_speed', 'wind_deg']
            ),
            lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v::VARCHAR AS FLOAT) END
        ) AS n
        FROM (SELECT {message_columns} FROM weather_messages)
    )
)
