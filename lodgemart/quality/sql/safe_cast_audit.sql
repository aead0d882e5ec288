SELECT
    table_name,
    column_name,
    count(*) - count(raw_value) AS null_rows,
    count(raw_value) - count(as_date) - count(as_money) AS failed_rows,
    count(as_date) + count(as_money) AS ok_rows,
    min(as_date) AS first_date,
    max(as_date) AS last_date,
    sum(as_money) AS total
FROM (
    SELECT *, $day(raw_value) AS as_date, if(is_double, $money(raw_value), NULL) AS as_money
    FROM raw_cells
    WHERE is_double
        OR column_name IN ('checkindate', 'check_out_date', 'created_at', 'joined_date', 'report_date')
)
GROUP BY ALL
