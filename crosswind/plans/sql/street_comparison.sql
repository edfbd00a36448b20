SELECT street, avg(COLUMNS('^(bicycle|car|motorcycle|bus|truck)$')) AS "avg_\1" FROM {live_traffic_rows} GROUP BY street
