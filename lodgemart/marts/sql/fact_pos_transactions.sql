SELECT
    $key(pos_transaction_id) AS pos_transaction_key,
    pos_transaction_id,
    md5(if($in_calendar(transaction_date), transaction_date::VARCHAR, 'Unknown')) AS date_key,
    md5(if(customer_id IN (SELECT customer_id FROM dim_customer), customer_id, 'GUEST')) AS customer_key,
    md5(if(hotel_name IN (SELECT hotel_name FROM dim_hotel), hotel_name, 'Unknown')) AS hotel_key,
    md5(if(item_name IN (SELECT product_name FROM dim_product), item_name, 'Unknown')) AS product_key,
    staff_id, quantity, unit_price, total_amount, payment_method
FROM stg_pos_transactions
