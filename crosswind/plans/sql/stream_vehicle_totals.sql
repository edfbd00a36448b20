SELECT street, count(*) AS live_rows,
       coalesce(sum(COLUMNS('^(bicycle|car|motorcycle|bus|truck)$')), 0)::BIGINT AS "total_\1"
FROM (SELECT * FROM {accepted_traffic} QUALIFY {last_write})
GROUP BY street
