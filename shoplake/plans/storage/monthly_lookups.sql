WITH picked AS (
    SELECT 'recent' AS report, * FROM shop_sales WHERE sold_at >= TIMESTAMP '2024-06-15'
    UNION ALL
    SELECT 'category', * FROM shop_sales
    WHERE sold_at >= TIMESTAMP '2024-06-15' AND product_id IN (SELECT id FROM products WHERE category = 'Electrónicos')
    UNION ALL
    SELECT 'product', * FROM shop_sales WHERE product_id = 1
    UNION ALL
    SELECT 'buyer', * FROM shop_sales WHERE customer_email = 'compras@durvelo.example'
)
SELECT report, strftime(sold_at, '%Y-%m') AS month, count(*) AS n_sales, sum(quantity)::BIGINT AS units_sold,
       sum(total)::DECIMAL(20, 2) AS revenue
FROM picked
GROUP BY ALL
