SELECT {traffic_reading} FROM {counted_frames}
