SELECT
    $key(item_name) AS product_key,
    item_name AS product_name,
    category,
    ifnull($from_billionths(mean), 0) AS unit_price_default
FROM (
    SELECT
        item_name,
        max(category) AS category,
        sum($billionths(unit_price)) AS total,
        nullif(count(unit_price), 0) AS priced,
        sign(total) * ((2 * abs(total) + priced) // (2 * priced)) AS mean
    FROM stg_pos_transactions
    GROUP BY item_name
)
