SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_visit) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT
        customer_id,
        max(transaction_date) AS last_visit,
        count(DISTINCT transaction_date) AS visit_days,
        ifnull(sum(total_amount), 0) AS spend
    FROM stg_pos_transactions SEMI JOIN known_customers USING (customer_id)
    WHERE $in_calendar(transaction_date)
    GROUP BY ALL
)
