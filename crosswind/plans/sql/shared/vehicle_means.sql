avg(COLUMNS('^(bicycle|car|motorcycle|bus|truck)$')) AS "\1_per_observation"
