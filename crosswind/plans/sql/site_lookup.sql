SELECT seq, r.street, execution_time, s.street IS NOT NULL AS listed, display_name, lat, lon
FROM traffic_readings r LEFT JOIN sites s ON r.street = s.street
