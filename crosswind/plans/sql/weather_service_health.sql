SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS calls,
       count(*) FILTER (http_status IS NULL) AS unanswered,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status NOT IN (200, 429)) AS failed,
       count(*) FILTER (http_status = 200 AND NOT is_usable) AS unreadable,
       count(*) FILTER (is_usable) AS usable,
       count(DISTINCT street) AS streets_asked,
       streets_asked - count(DISTINCT street) FILTER (is_usable) AS streets_unserved
FROM (SELECT {response_columns} FROM weather_responses)
WHERE fetched_at IS NOT NULL
GROUP BY hour_start
