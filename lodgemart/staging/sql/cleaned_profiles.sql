-- Registered profiles, which have no change_id, and feed rows, cleaned alike.
SELECT
    customer_id, full_name, email,
    nullif(COLUMNS(['phone', 'city', 'nationality']), ''),
    nullif($title(loyalty_tier), '') AS loyalty_tier,
    $day(joined_date) AS joined_date,
    ifnull(
        len(split(email, '@')) = 2 AND email LIKE '_%@_%._%' AND NOT regexp_matches(email, '[\t\n\f\r]'),
        false
    ) AS is_email_valid,
    change_id, changed_at, delivered_on
FROM (
    SELECT * REPLACE (
        $strip(customer_id) AS customer_id,
        $strip(full_name) AS full_name,
        $strip(email).replace(' ', '').lower() AS email,
        $strip(phone) AS phone,
        $strip(city) AS city,
        $strip(nationality) AS nationality,
        $strip(loyalty_tier) AS loyalty_tier
    )
    FROM (FROM raw_customers UNION ALL BY NAME FROM customer_changes)
)
