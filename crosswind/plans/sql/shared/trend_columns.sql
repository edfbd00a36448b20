street, rollup_date, part_of_day,
part_of_day || ' ' || strftime(rollup_date, '%d-%m-%Y') AS period_label,
(row_number() OVER (PARTITION BY street ORDER BY min(execution_time)))::INT AS period_number
