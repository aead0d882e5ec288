SELECT
    pos_transaction_id,
    quantity,
    line_total AS total_amount,
    line_price AS unit_price,
    CASE
        WHEN line_total IS DISTINCT FROM stated_amount THEN 'total'
        WHEN line_price IS DISTINCT FROM stated_price THEN 'price'
        ELSE 'none'
    END AS filled
FROM ranked_lines
