(SELECT frame_id, street, captured_at, unnest(list_append(boxes, NULL)) AS box FROM frame_detections)
