*,
CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{]') THEN payload::JSON END AS doc,
CASE WHEN json_type(doc, '$.street') = 'VARCHAR' THEN doc ->> '$.street' END AS street,
CASE WHEN regexp_full_match(doc ->> '$.execution_time', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
     THEN try_strptime(doc ->> '$.execution_time', '%Y-%m-%d %H:%M:%S') END AS execution_time,
CASE WHEN doc IS NULL THEN 'unreadable' WHEN street IS NULL THEN 'no_street'
     WHEN execution_time IS NULL THEN 'no_time' END AS reject_reason
