SELECT
    $strip(l.pos_transaction_id) AS pos_transaction_id,
    $strip(l.outlet_name) AS outlet_name,
    coalesce(outlet.hotel_name, nullif($strip(l.hotel_name), ''), 'Unknown') AS hotel_name,
    dated.parsed_date AS transaction_date,
    $strip(l.customer_id) AS customer_id,
    item.label AS item_name,
    coalesce(menu.category, nullif($strip(l.category), ''), 'Other') AS category,
    l.quantity,
    payment.label AS payment_method,
    $strip(l.staff_id) AS staff_id,
    l.line_total AS total_amount,
    l.line_price AS unit_price
FROM ranked_lines AS l
JOIN pos_date_audit AS dated ON dated.raw_value IS NOT DISTINCT FROM l.transaction_date
JOIN pos_code_audit AS item
    ON item.column_name = 'item_name' AND item.raw_value IS NOT DISTINCT FROM l.item_name
JOIN pos_code_audit AS payment
    ON payment.column_name = 'payment_method' AND payment.raw_value IS NOT DISTINCT FROM l.payment_method
LEFT JOIN outlet_hotels AS outlet ON outlet.outlet_name = $strip(l.outlet_name)
LEFT JOIN menu_categories AS menu ON menu.item_name = item.label
WHERE l.place = 1
