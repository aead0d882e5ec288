SELECT
    c.column_name,
    c.raw_value,
    coalesce(k.label, $title(c.trimmed), if(c.column_name = 'payment_method', 'Unknown', NULL)) AS label,
    k.label IS NOT NULL AS recognised,
    c.row_count
FROM (
    SELECT column_name, raw_value, $strip(raw_value) AS trimmed, count(*) AS row_count
    FROM raw_pos_transactions UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (item_name, payment_method))
    GROUP BY ALL
) AS c
LEFT JOIN known_spellings AS k ON k.column_name = c.column_name AND k.spelling = lower(c.trimmed)
