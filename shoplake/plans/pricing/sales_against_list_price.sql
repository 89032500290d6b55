WITH changes AS (
    SELECT product_id, changed_at, last(price ORDER BY update_id) AS price
    FROM product_updates
    WHERE list_contains(set_columns, 'price')
    GROUP BY ALL
)
SELECT s.id AS sale_id, s.product_id, s.sold_at, s.unit_price, if(c.changed_at IS NULL, p.price, c.price) AS list_price,
       ((list_price - s.unit_price)::DECIMAL(22, 2) * s.quantity)::DECIMAL(22, 2) AS discount
FROM shop_sales s
JOIN products p ON p.id = s.product_id
ASOF LEFT JOIN changes c ON c.product_id = s.product_id AND s.sold_at >= c.changed_at
WHERE s.sold_at IS NOT NULL
