SELECT
    ifnull(past.loyalty_tier, 'Unknown') AS tier_then,
    ifnull(present.loyalty_tier, 'Unknown') AS tier_now,
    count(*) AS bookings,
    ifnull(sum(net_revenue_idr), 0) AS net_revenue
FROM stg_bookings AS b
LEFT JOIN customer_scd2_history AS past
    ON past.customer_id = b.customer_id
    AND ifnull(past.valid_from, '-infinity') <= booking_created_at
    AND booking_created_at < ifnull(past.valid_to, 'infinity')
LEFT JOIN customer_scd2_history AS present ON present.customer_id = b.customer_id AND present.is_current
GROUP BY ALL
