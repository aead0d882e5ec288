-- Snapshot rows, which have no change_id, and feed rows, cleaned alike.
SELECT
    r.change_id, r.changed_at, r.delivered_on, r.nights,
    $strip(r.bookingid) AS booking_id,
    $strip(r.hotel_name) AS hotel_name,
    $strip(r.customer_id) AS customer_id,
    nullif($strip(r.customername), '') AS customer_name,
    $strip(r.customer_email).replace(' ', '').lower() AS customer_email,
    nullif($title(r.room_text), '') AS room_type,
    nullif($title(r.channel_text), '') AS channel,
    nullif($title(r.source_text), '') AS booking_source,
    ifnull(status.label, 'Unknown') AS booking_status,
    loyalty.label IS NOT DISTINCT FROM 'true' AS is_loyalty_member,
    $day(r.created_at) AS booking_created_at,
    r.arrival AS check_in_date,
    r.departure < r.arrival AS inverted,
    CASE
        WHEN inverted IS NOT TRUE THEN r.departure
        WHEN r.nights BETWEEN DATE '0001-01-01' - r.arrival AND DATE '9999-12-31' - r.arrival
            THEN r.arrival + r.nights::INTEGER
    END AS check_out_date,
    r.code AS currency,
    ifnull(MAP {'USD': 15800, 'SGD': 11700, 'AUD': 10200}[r.code], 1)::DOUBLE AS fixed_rate,
    $money(r.ratepernight) AS rate_per_night,
    $money(r.totalrevenue_idr) AS stated_amount,
    r.discount AS discount_pct,
    ifnull(stated_amount::DOUBLE, rate_per_night::DOUBLE * r.nights * fixed_rate) AS gross_revenue_idr,
    gross_revenue_idr * (1 - ifnull(r.discount::DOUBLE, 0)) AS net_revenue_idr
FROM (
    SELECT
        *,
        $strip(roomtype) AS room_text,
        $strip(channel) AS channel_text,
        $strip(bookingsource) AS source_text,
        upper($strip(currency)) AS code,
        $day(checkindate) AS arrival,
        $day(check_out_date) AS departure,
        $money(discount_pct) AS discount
    FROM (FROM raw_bookings UNION ALL BY NAME FROM booking_changes)
) AS r
LEFT JOIN known_spellings AS status
    ON status.column_name = 'booking_status' AND status.spelling = lower($strip(r.booking_status))
LEFT JOIN known_spellings AS loyalty
    ON loyalty.column_name = 'is_loyalty_member'
    AND loyalty.spelling = lower($strip(r.is_loyalty_member))
