row_number() OVER (PARTITION BY street, execution_time ORDER BY seq DESC) = 1
