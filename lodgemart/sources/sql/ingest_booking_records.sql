SELECT
    record_id, file_name,
    fields[1] AS bookingid, fields[2] AS hotel_name, fields[3] AS roomtype, fields[4] AS customer_id,
    fields[5] AS customername, fields[6] AS customer_email, fields[7] AS checkindate,
    fields[8] AS check_out_date, try_cast(fields[9] AS BIGINT) AS nights, fields[10] AS booking_status,
    fields[11] AS channel, fields[12] AS bookingsource, try_cast(fields[13] AS DOUBLE) AS ratepernight,
    fields[14] AS currency, try_cast(fields[15] AS DOUBLE) AS totalrevenue_idr,
    try_cast(fields[16] AS DOUBLE) AS discount_pct, fields[17] AS is_loyalty_member,
    fields[18] AS created_at
FROM judged_records
WHERE target_table = 'raw_bookings' AND record_no <> 1 AND fault IS NULL
