SELECT {traffic_reading}, traffic_density, execution_hour FROM {accepted_traffic} QUALIFY {last_write}
