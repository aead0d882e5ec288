SELECT
    c.column_name,
    c.raw_value,
    ifnull(k.label, if(c.column_name = 'booking_status', 'Unknown', 'false')) AS label,
    k.label IS NOT NULL AS recognised,
    count(*) AS row_count
FROM raw_cells AS c
LEFT JOIN known_spellings AS k ON k.column_name = c.column_name AND k.spelling = lower($strip(c.raw_value))
WHERE c.column_name IN ('booking_status', 'is_loyalty_member')
GROUP BY ALL
