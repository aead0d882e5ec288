WITH visits AS (
    SELECT hotel_key, customer_key, count(*) AS times
    FROM fact_bookings
    WHERE $stayed(booking_status) AND customer_key <> md5('GUEST')
    GROUP BY ALL
), spent AS (
    SELECT hotel_key, sum(total_amount) AS amount
    FROM fact_pos_transactions SEMI JOIN visits USING (hotel_key, customer_key)
    GROUP BY ALL
)
SELECT
    hotel_name,
    count(*) AS customers,
    sum(times)::BIGINT AS stays,
    ifnull(any_value(amount), 0) AS fb_amount,
    fb_amount::DOUBLE / stays AS fb_per_stay
FROM visits
JOIN dim_hotel USING (hotel_key)
LEFT JOIN spent USING (hotel_key)
GROUP BY hotel_name
