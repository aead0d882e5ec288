SELECT
    currency,
    count(*) AS bookings,
    min(rate) AS min_rate,
    median(rate) AS median_rate,
    max(rate) AS max_rate,
    fixed_rate,
    count(*) FILTER (abs(rate - fixed_rate) <= fixed_rate * 0.00100000000001) AS agreeing
FROM (
    SELECT *, stated_amount::DOUBLE / rate_per_night::DOUBLE / nights AS rate
    FROM cleaned_bookings
    WHERE change_id IS NULL AND stated_amount > 0 AND rate_per_night > 0 AND nights > 0
)
GROUP BY ALL
