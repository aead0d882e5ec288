SELECT column_name, raw_value, trimmed, nullif($title(trimmed), '') AS titled, row_count
FROM (
    SELECT column_name, raw_value, $strip(raw_value) AS trimmed, count(*) AS row_count
    FROM raw_cells
    WHERE column_name IN ('roomtype', 'channel', 'bookingsource', 'loyalty_tier', 'platform', 'target_audience')
    GROUP BY ALL
)
