-- Every raw line with its place among the lines of its id, and its amounts.
-- Decimal division is inexact in DuckDB, so amounts are worked out in whole billionths.
WITH stated AS (
    SELECT
        *,
        CASE WHEN regexp_full_match($strip(bare), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast($strip(bare) AS DECIMAL(38, 9)) END AS stated_amount,
        $money(unit_price) AS stated_price
    FROM (SELECT *, total_amount.replace('IDR', '').replace(',', '') AS bare FROM raw_pos_transactions)
), derived AS (
    SELECT
        *,
        try($billionths(stated_price) * quantity) AS product,
        sign(stated_amount) * sign(quantity) * (
            (2 * abs($billionths(stated_amount)) + abs(quantity::HUGEINT))
            // nullif(2 * abs(quantity::HUGEINT), 0)
        ) AS quotient
    FROM stated
)
SELECT
    *,
    ifnull(stated_amount, try($from_billionths(product))) AS line_total,
    ifnull(stated_price, $from_billionths(quotient)) AS line_price,
    count(*) OVER (PARTITION BY pos_transaction_id) AS copies,
    row_number() OVER (
        PARTITION BY pos_transaction_id
        ORDER BY
            transaction_date DESC NULLS LAST, outlet_name NULLS FIRST, hotel_name NULLS FIRST,
            customer_id NULLS FIRST, item_name NULLS FIRST, category NULLS FIRST,
            quantity NULLS FIRST, unit_price NULLS FIRST, total_amount NULLS FIRST,
            payment_method NULLS FIRST, staff_id NULLS FIRST
    ) AS place
FROM derived
