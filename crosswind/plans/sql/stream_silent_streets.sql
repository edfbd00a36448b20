SELECT street, received_at AS silent_since,
       lead(received_at) OVER (PARTITION BY street ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT street, received_at FROM {accepted_traffic})
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 60 MINUTE
