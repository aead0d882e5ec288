WITH changes AS (
    SELECT 'booking_changes' AS feed, $strip(bookingid) AS id, change_id, changed_at, delivered_on
    FROM booking_changes
    UNION ALL
    SELECT 'customer_changes', $strip(customer_id), change_id, changed_at, delivered_on
    FROM customer_changes
), judged AS (
    SELECT *, NOT EXISTS (
        SELECT 1
        FROM changes AS earlier
        WHERE earlier.feed = c.feed AND earlier.id = c.id AND earlier.delivered_on < c.delivered_on
            AND (earlier.changed_at, earlier.change_id) > (c.changed_at, c.change_id)
    ) AS is_news
    FROM changes AS c
)
SELECT
    feed,
    delivered_on,
    count(*) AS row_count,
    count(*) - count(nullif(id, '')) AS rows_without_id,
    count(DISTINCT nullif(id, '')) AS records,
    records - count(DISTINCT nullif(id, '')) FILTER (is_news) AS outdated_records,
    max(delivered_on - changed_at::DATE)::INTEGER AS longest_delay_days
FROM judged
GROUP BY feed, delivered_on
