SELECT DISTINCT {traffic_reading}, year, month, day FROM {accepted_traffic}
