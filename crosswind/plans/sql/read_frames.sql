SELECT file_path, street, date_trunc('second', modified_at) AS execution_time, octet_length(file_bytes) AS byte_count,
       try_cast('0x' || header[33:40] AS INT) AS width, try_cast('0x' || header[41:48] AS INT) AS height
FROM (
    SELECT *, CASE WHEN octet_length(file_bytes) >= 24 AND starts_with(hex(file_bytes), '89504E470D0A1A0A')
                   THEN hex(file_bytes) END AS header
    FROM {frames}
)
