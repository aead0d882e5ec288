SELECT DISTINCT booking_id, customer_id, hotel_name, check_in_date, check_out_date
FROM room_stays SEMI JOIN known_customers USING (customer_id)
WHERE booking_id <> ''
