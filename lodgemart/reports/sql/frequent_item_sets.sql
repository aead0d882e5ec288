-- Frequent sets are extended one item at a time, in every basket that holds them.
WITH RECURSIVE held (basket, item_names) AS (
    SELECT DISTINCT basket, []::VARCHAR[] FROM basket_items
    UNION ALL
    SELECT basket, list_append(item_names, item_name) AS longer
    FROM held JOIN basket_items USING (basket)
    WHERE item_name > ifnull(item_names[-1], '')
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(3, (SELECT max(basket) / 500 FROM basket_items))
)
SELECT
    item_names,
    len(item_names)::INTEGER AS set_size,
    count(*) AS baskets,
    count(*) / (SELECT max(basket) FROM basket_items) AS support
FROM held
WHERE len(item_names) > 0
GROUP BY item_names
