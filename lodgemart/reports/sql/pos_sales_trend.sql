WITH sold AS (
    SELECT hotel_name, transaction_date AS sold_on, sum(total_amount) AS amount
    FROM stg_pos_transactions
    WHERE $in_calendar(transaction_date)
    GROUP BY ALL
), series AS (
    SELECT
        hotel_name,
        min(sold_on) AS first_day,
        unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY))::DATE AS date_day
    FROM sold
    GROUP BY hotel_name
)
SELECT
    hotel_name,
    date_day,
    ifnull(sum(amount) FILTER (sold_on = date_day), 0) AS sales_amount,
    ifnull(sum(amount) FILTER (sold_on BETWEEN date_day - 6 AND date_day), 0) AS trailing_7d,
    ifnull(sum(amount) FILTER (sold_on BETWEEN date_trunc('month', date_day) AND date_day), 0) AS month_to_date,
    if(date_day - 364 < first_day, NULL, ifnull(sum(amount) FILTER (sold_on = date_day - 364), 0)) AS prior_year
FROM series JOIN sold USING (hotel_name)
GROUP BY hotel_name, date_day, first_day
