SELECT
    pos_transaction_id, outlet_name, hotel_name, transaction_date, customer_id, item_name, category,
    quantity, unit_price, total_amount, payment_method, staff_id, copies
FROM ranked_lines
WHERE place = 1
