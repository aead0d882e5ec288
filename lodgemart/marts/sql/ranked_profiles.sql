SELECT
    *,
    list_count([phone, city, loyalty_tier]) AS filled,
    row_number() OVER (
        PARTITION BY customer_id
        ORDER BY
            NOT is_email_valid, -list_count([phone, city, loyalty_tier]), joined_date DESC NULLS LAST,
            email NULLS FIRST, full_name NULLS FIRST, phone NULLS FIRST, city NULLS FIRST,
            nationality NULLS FIRST, loyalty_tier NULLS FIRST
    ) AS place,
    count(*) OVER (PARTITION BY customer_id) AS profiles
FROM stg_customers
