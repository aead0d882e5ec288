SELECT
    grouping(hotel_name, channel, year_quarter)::INTEGER AS rolled_up,
    hotel_name, channel, year_quarter,
    count(*) AS bookings,
    count(*) FILTER (booking_status = 'Cancelled') AS cancelled,
    count(DISTINCT nullif(customer_id, '')) AS customers,
    ifnull(sum(net_revenue_idr), 0) AS net_revenue
FROM (
    SELECT *, if($in_calendar(check_in_date), year(check_in_date) || '-Q' || quarter(check_in_date), NULL) AS year_quarter
    FROM stg_bookings
)
GROUP BY CUBE (hotel_name, channel, year_quarter)
HAVING count(*) > 0
