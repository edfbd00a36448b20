*,
CASE WHEN json_valid(response_body) THEN response_body::JSON END AS doc,
coalesce(http_status = 200 AND json_type(doc) = 'OBJECT', false) AS is_usable,
doc ->> '$.weather[0].main' AS main,
doc ->> '$.weather[0].description' AS description,
list_transform(
    json_extract(doc, ['$.main.temp', '$.main.feels_like', '$.main.temp_min', '$.main.temp_max',
                       '$.main.pressure', '$.main.humidity', '$.wind.speed', '$.wind.deg']),
    lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN v::DOUBLE END
) AS n
