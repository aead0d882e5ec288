WITH survivors AS (
    SELECT DISTINCT
        md5(customer_id) AS customer_key,
        first(customer_id) OVER (
            PARTITION BY cluster_id
            ORDER BY
                NOT is_email_valid, filled DESC, joined_date DESC NULLS LAST, email NULLS FIRST,
                full_name NULLS FIRST, phone NULLS FIRST, city NULLS FIRST, nationality NULLS FIRST,
                loyalty_tier NULLS FIRST, customer_id
        ) AS survivor
    FROM ranked_profiles JOIN customer_identity_clusters USING (customer_id)
    WHERE customer_id <> 'GUEST'
), activity AS (
    SELECT customer_key, booking_key, net_revenue_idr FROM fact_bookings
    UNION ALL BY NAME
    SELECT customer_key, pos_transaction_key, total_amount FROM fact_pos_transactions
), totals AS (
    SELECT
        survivor,
        count(DISTINCT customer_key) AS id_count,
        count(booking_key) AS bookings,
        count(pos_transaction_key) AS pos_lines,
        ifnull(sum(net_revenue_idr), 0) AS net_revenue,
        ifnull(sum(total_amount), 0) AS fb_amount
    FROM survivors LEFT JOIN activity USING (customer_key)
    GROUP BY survivor
)
SELECT customer_id, customer_key, full_name, email, loyalty_tier, totals.* EXCLUDE (survivor)
FROM known_customers JOIN totals ON survivor = customer_id
