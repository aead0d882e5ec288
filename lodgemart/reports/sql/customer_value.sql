SELECT
    customer_id,
    loyalty_tier,
    count(booking_status) AS stays,
    ifnull(sum(net_revenue_idr), 0) AS room_revenue,
    count(payment_method) AS pos_lines,
    ifnull(sum(total_amount), 0) AS fb_amount,
    count(DISTINCT active_on) AS active_days,
    min(active_on) AS first_activity,
    max(active_on) AS last_activity
FROM known_customers
LEFT JOIN (
    SELECT *, check_in_date AS active_on FROM stg_bookings WHERE $stayed(booking_status) AND $in_calendar(active_on)
    UNION ALL BY NAME
    SELECT *, transaction_date AS active_on FROM stg_pos_transactions WHERE $in_calendar(active_on)
) USING (customer_id)
GROUP BY ALL
