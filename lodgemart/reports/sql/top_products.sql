SELECT
    hotel_name,
    year_month,
    (row_number() OVER (period ORDER BY sales_amount DESC, item_name))::INTEGER AS sales_rank,
    item_name, units, sales_amount,
    sales_amount::DOUBLE / nullif(sum(sales_amount) OVER period, 0) AS sales_share
FROM (
    SELECT
        hotel_name, $month(transaction_date) AS year_month, item_name,
        ifnull(sum(quantity), 0)::BIGINT AS units,
        ifnull(sum(total_amount), 0) AS sales_amount
    FROM stg_pos_transactions
    WHERE $in_calendar(transaction_date) AND item_name <> ''
    GROUP BY ALL
)
WINDOW period AS (PARTITION BY hotel_name, year_month)
QUALIFY sales_rank <= 5
