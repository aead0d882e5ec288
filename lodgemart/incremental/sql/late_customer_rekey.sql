SELECT pos_transaction_id, customer_id, md5(customer_id) AS customer_key, known_since, total_amount
FROM stg_pos_transactions
JOIN (SELECT customer_id, min(delivered_on) AS known_since FROM customer_edits GROUP BY ALL) USING (customer_id)
ANTI JOIN dim_customer USING (customer_id)
