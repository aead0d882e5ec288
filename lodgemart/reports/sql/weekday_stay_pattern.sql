SELECT
    year(check_in_date)::INTEGER AS year,
    quarter(check_in_date)::INTEGER AS quarter,
    dayname(check_in_date) AS arrival_day,
    dayname(check_out_date) AS departure_day,
    count(*) AS stays,
    count(*) FILTER ($in_calendar(booking_created_at) AND isodow(booking_created_at) >= 6)
        AS booked_at_weekend,
    avg(nights) AS average_nights,
    ifnull(sum(net_revenue_idr), 0) AS net_revenue
FROM stg_bookings
WHERE $stayed(booking_status) AND $in_calendar(check_in_date) AND $in_calendar(check_out_date)
GROUP BY ALL
