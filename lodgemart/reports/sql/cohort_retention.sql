SELECT
    *,
    max(customers) FILTER (months_later = 0) OVER (PARTITION BY cohort_month) AS cohort_size,
    customers / cohort_size AS retention
FROM (
    SELECT
        $month(first_stay) AS cohort_month,
        date_diff('month', first_stay, check_in_date)::INTEGER AS months_later,
        count(DISTINCT customer_id) AS customers
    FROM (
        SELECT *, min(check_in_date) OVER (PARTITION BY customer_id) AS first_stay
        FROM room_stays SEMI JOIN known_customers USING (customer_id)
    )
    GROUP BY ALL
)
