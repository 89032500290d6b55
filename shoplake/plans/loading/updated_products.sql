-- A value is wrapped in a list, so that a change to null differs from no change.
WITH net AS (
    SELECT product_id, max(changed_at) AS changed_at,
           last([category] ORDER BY changed_at, update_id) FILTER (list_contains(set_columns, 'category')) AS category,
           last([price] ORDER BY changed_at, update_id) FILTER (list_contains(set_columns, 'price')) AS price,
           last([stock] ORDER BY changed_at, update_id) FILTER (list_contains(set_columns, 'stock')) AS stock
    FROM product_updates
    GROUP BY product_id
)
SELECT p.id, p.name, coalesce(n.category, [p.category])[1] AS category, coalesce(n.price, [p.price])[1] AS price,
       coalesce(n.stock, [p.stock])[1] AS stock, p.description, p.created_at,
       coalesce(n.changed_at, p.updated_at) AS updated_at
FROM products p LEFT JOIN net n ON n.product_id = p.id
