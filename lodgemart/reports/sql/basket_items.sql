SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, outlet_name, transaction_date) AS basket, item_name
FROM stg_pos_transactions SEMI JOIN known_customers USING (customer_id)
WHERE transaction_date IS NOT NULL AND quantity > 0 AND outlet_name <> '' AND item_name <> ''
