(
    SELECT *, regexp_extract(string_split(file_path, '/')[-1], '(?s)^screenshot_(.+)\.png$', 1) AS street
    FROM camera_frames
    WHERE street <> '' AND octet_length(file_bytes) > 0
)
