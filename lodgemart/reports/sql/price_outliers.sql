SELECT
    pos_transaction_id, hotel_name, item_name, staff_id, unit_price,
    twice_median / 2e9 AS median_price,
    if(2 * $billionths(unit_price) > twice_median, 'high', 'low') AS direction
FROM stg_pos_transactions
JOIN (
    SELECT
        hotel_name,
        item_name,
        list($billionths(unit_price) ORDER BY unit_price) AS prices,
        prices[(count(*) + 1) // 2] + prices[count(*) // 2 + 1] AS twice_median
    FROM stg_pos_transactions
    WHERE item_name <> '' AND unit_price > 0
    GROUP BY hotel_name, item_name
    HAVING count(*) >= 5
) USING (hotel_name, item_name)
WHERE unit_price > 0
    AND (2 * $billionths(unit_price) > 3 * twice_median OR 6 * $billionths(unit_price) < twice_median)
