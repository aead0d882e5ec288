SELECT
    lost.customer_id, lost.place AS profile_rank, lost.email, lost.loyalty_tier, kept.email AS kept_email,
    CASE
        WHEN lost.is_email_valid <> kept.is_email_valid THEN 'email_validity'
        WHEN lost.filled <> kept.filled THEN 'completeness'
        WHEN lost.joined_date IS DISTINCT FROM kept.joined_date THEN 'joined_date'
        WHEN lost.email IS DISTINCT FROM kept.email THEN 'email'
        ELSE 'tie'
    END AS lost_on
FROM ranked_profiles AS lost
JOIN ranked_profiles AS kept ON kept.customer_id IS NOT DISTINCT FROM lost.customer_id
WHERE kept.place = 1 AND lost.place > 1
