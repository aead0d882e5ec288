SELECT
    delivery AS delivered_on,
    hotel_name,
    $month(check_in_date) AS year_month,
    count(*) AS bookings,
    sum(gross_revenue_idr) AS gross_revenue,
    sum(net_revenue_idr) AS net_revenue
FROM (
    SELECT d.delivery, b.*
    FROM (SELECT DISTINCT delivered_on AS delivery FROM booking_changes) AS d
    JOIN cleaned_bookings AS b ON b.change_id IS NULL OR (b.booking_id <> '' AND b.delivered_on <= d.delivery)
    QUALIFY rank() OVER (PARTITION BY delivery, booking_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
WHERE hotel_name IS NOT NULL AND $in_calendar(check_in_date)
GROUP BY ALL
