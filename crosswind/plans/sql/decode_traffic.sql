SELECT seq, {traffic_reading}, reject_reason FROM {decoded_traffic}
