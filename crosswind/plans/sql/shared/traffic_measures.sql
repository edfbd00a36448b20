avg(COLUMNS('^(bicycle|car|motorcycle|bus|truck)$'))::FLOAT AS "\1_per_observation",
max(COLUMNS('^(bicycle|car|motorcycle|bus|truck)$')) AS "max_\1_count"
