(count(*) FILTER (box.confidence > threshold AND box.class_id = 1))::INT AS bicycle,
(count(*) FILTER (box.confidence > threshold AND box.class_id = 2))::INT AS car,
(count(*) FILTER (box.confidence > threshold AND box.class_id = 3))::INT AS motorcycle,
(count(*) FILTER (box.confidence > threshold AND box.class_id = 5))::INT AS bus,
(count(*) FILTER (box.confidence > threshold AND box.class_id = 7))::INT AS truck,
(count(*) FILTER (box.confidence > threshold AND box.class_id = 9))::INT AS traffic_light,
(count(*) FILTER (box.confidence > threshold AND box.class_id = 11))::INT AS stop_sign
