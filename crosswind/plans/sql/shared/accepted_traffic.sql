(SELECT {traffic_columns} FROM {decoded_traffic} WHERE {has_key})
