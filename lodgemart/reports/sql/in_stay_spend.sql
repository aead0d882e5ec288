SELECT booking_id, count(line) AS line_count, ifnull(sum(total_amount), 0) AS fb_amount
FROM (SELECT DISTINCT booking_id FROM identified_stays)
LEFT JOIN (
    SELECT line, booking_id, total_amount
    FROM (SELECT *, row_number() OVER () AS line FROM stg_pos_transactions)
    JOIN identified_stays USING (customer_id, hotel_name)
    WHERE transaction_date BETWEEN check_in_date AND check_out_date
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY check_in_date DESC, booking_id) = 1
) USING (booking_id)
GROUP BY ALL
