SELECT
    $key(customer_id) AS customer_key, customer_id, full_name, email, phone, city, nationality,
    ifnull(loyalty_tier, 'Bronze') AS loyalty_tier, joined_date, profiles
FROM ranked_profiles
WHERE place = 1
