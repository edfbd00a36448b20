SELECT seq, street, execution_time, {score} AS density_score, {density_class} AS traffic_density FROM traffic_readings
