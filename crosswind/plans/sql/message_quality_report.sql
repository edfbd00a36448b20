WITH graded AS (
    SELECT *, CASE WHEN reject_reason = 'unreadable' THEN 'unreadable'
                   WHEN reject_reason IS NOT NULL THEN 'unkeyed'
                   WHEN seq > min(seq) OVER (PARTITION BY feed, payload) THEN 'repeated'
                   WHEN is_incomplete THEN 'incomplete'
                   ELSE 'clean' END AS grade
    FROM (
        SELECT *, 'traffic' AS feed FROM {decoded_traffic}
        UNION ALL BY NAME
        SELECT *, 'weather' AS feed FROM {decoded_weather}
    )
)
SELECT feed, date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
       count(*) FILTER (grade = 'unreadable') AS unreadable, count(*) FILTER (grade = 'unkeyed') AS unkeyed,
       count(*) FILTER (grade = 'repeated') AS repeated, count(*) FILTER (grade = 'incomplete') AS incomplete,
       count(*) FILTER (grade = 'clean') AS clean
FROM graded
GROUP BY ALL
