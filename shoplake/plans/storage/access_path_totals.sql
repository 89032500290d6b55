WITH amounts (access, value, amount) AS (
    SELECT 'month', strftime(sold_at, '%Y-%m'), total FROM shop_sales
    UNION ALL SELECT 'product', product_id::VARCHAR, total FROM shop_sales
    UNION ALL SELECT 'email', customer_email, total FROM shop_sales
    UNION ALL SELECT 'category', category, price FROM products
)
SELECT access, value, count(*) AS n_rows, sum(amount)::DECIMAL(20, 2) AS amount
FROM amounts
GROUP BY ALL
