WITH looked_up AS (
    SELECT
        'outlet_hotels' AS list_name,
        $strip(l.outlet_name) AS entry,
        outlet.hotel_name AS listed_value,
        nullif($strip(l.hotel_name), '') AS own
    FROM raw_pos_transactions AS l
    LEFT JOIN outlet_hotels AS outlet ON outlet.outlet_name = $strip(l.outlet_name)
    UNION ALL
    SELECT 'menu_categories', item.label, menu.category, nullif($strip(l.category), '')
    FROM raw_pos_transactions AS l
    JOIN pos_code_audit AS item
        ON item.column_name = 'item_name' AND item.raw_value IS NOT DISTINCT FROM l.item_name
    LEFT JOIN menu_categories AS menu ON menu.item_name = item.label
)
SELECT
    list_name,
    entry,
    listed_value,
    count(*) AS line_count,
    count(*) FILTER (own IS NULL) AS filled_lines,
    count(*) FILTER (own <> listed_value) AS overruled_lines
FROM looked_up
GROUP BY ALL
