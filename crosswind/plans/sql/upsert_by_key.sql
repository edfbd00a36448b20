SELECT street, execution_time, {vehicles}, traffic_light, stop_sign,
       CASE WHEN NOT is_message THEN 'kept'
            WHEN bool_and(is_message) OVER (PARTITION BY street, execution_time) THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM (
    SELECT false AS is_message, seq, {traffic_reading} FROM {traffic_rows}
    UNION ALL
    SELECT true, seq, {traffic_reading} FROM {accepted_traffic}
)
QUALIFY row_number() OVER (PARTITION BY street, execution_time ORDER BY is_message DESC, seq DESC) = 1
