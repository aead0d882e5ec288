SELECT
    ifnull(hotel_name, 'Unknown') AS hotel_name,
    $month(check_in_date) AS year_month,
    sum(gross_revenue_idr) AS gross_revenue,
    sum(net_revenue_idr) AS net_revenue
FROM stg_bookings AS b
WHERE $in_calendar(check_in_date) AND ifnull(b.hotel_name, 'Unknown') IN (SELECT hotel_name FROM dim_hotel)
GROUP BY ALL
