*, {score} AS score, {density_class} AS traffic_density, {time_columns}
