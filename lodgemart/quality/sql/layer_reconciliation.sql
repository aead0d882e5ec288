WITH members AS (
    SELECT
        list(value) FILTER (model = 'dim_hotel') AS hotels,
        list(value) FILTER (model = 'dim_product') AS products,
        list(value) FILTER (model = 'dim_campaign') AS campaigns,
        list(value) FILTER (model = 'dim_date') AS dates
    FROM dimension_keys
), facts (fact, amount, joinable) AS (
    SELECT
        'fact_bookings', gross_revenue_idr,
        hotel_key IN hotels AND check_in_date_key IN dates AND check_out_date_key IN dates
            AND booking_created_date_key IN dates
    FROM fact_bookings, members
    UNION ALL
    SELECT 'fact_pos_transactions', total_amount, hotel_key IN hotels AND date_key IN dates AND product_key IN products
    FROM fact_pos_transactions, members
    UNION ALL
    SELECT 'fact_marketing_daily', spend_idr, hotel_key IN hotels AND date_key IN dates AND campaign_key IN campaigns
    FROM fact_marketing_daily, members
), sources (fact, raw_rows, filled) AS (
    SELECT 'fact_bookings', count(*), sum(gross_revenue_idr) FILTER (stated_amount IS NULL)
    FROM cleaned_bookings WHERE change_id IS NULL
    UNION ALL
    SELECT 'fact_pos_transactions', count(*), sum(line_total) FILTER (stated_amount IS NULL AND place = 1)
    FROM ranked_lines
    UNION ALL
    SELECT 'fact_marketing_daily', count(*), 0 FROM raw_marketing_performance
)
SELECT
    fact,
    raw_rows,
    count(*) AS fact_rows,
    raw_rows - count(*) AS removed_rows,
    ifnull(sum(amount), 0) AS fact_amount,
    ifnull(filled, 0) AS filled_amount,
    count(*) FILTER (joinable) AS joinable_rows,
    ifnull(sum(amount) FILTER (joinable), 0) AS joinable_amount
FROM facts JOIN sources USING (fact)
GROUP BY fact, raw_rows, filled
