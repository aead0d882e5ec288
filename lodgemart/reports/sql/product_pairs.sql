WITH counted AS (SELECT *, count(*) OVER (PARTITION BY item_name) AS holders FROM basket_items)
SELECT
    a.item_name AS item_a,
    b.item_name AS item_b,
    count(*) AS baskets,
    a.holders AS baskets_a,
    b.holders AS baskets_b,
    count(*) * (SELECT max(basket) FROM basket_items) / (a.holders * b.holders) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.item_name < b.item_name
GROUP BY a.item_name, b.item_name, a.holders, b.holders
HAVING count(*) >= 2
