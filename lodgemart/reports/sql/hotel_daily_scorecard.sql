SELECT
    ifnull(hotel_name, 'Unknown') AS hotel_name,
    date_day,
    count(booking_status) AS arrivals,
    ifnull(sum(net_revenue_idr), 0) AS room_revenue,
    count(payment_method) AS pos_lines,
    ifnull(sum(total_amount), 0) AS fb_amount,
    ifnull(sum(spend_idr), 0) AS ad_spend
FROM (
    SELECT *, check_in_date AS date_day FROM stg_bookings WHERE $stayed(booking_status)
    UNION ALL BY NAME SELECT *, transaction_date AS date_day FROM stg_pos_transactions
    UNION ALL BY NAME SELECT *, campaign_date AS date_day FROM stg_marketing_performance
)
WHERE $in_calendar(date_day)
GROUP BY ALL
