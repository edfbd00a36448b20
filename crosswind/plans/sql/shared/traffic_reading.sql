street, {vehicles}, traffic_light, stop_sign, execution_time
