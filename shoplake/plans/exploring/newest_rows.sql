SELECT 'products' AS source, (row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id))::INT AS position,
       id, name, category, created_at AS row_time, price AS amount
FROM products
QUALIFY position <= 5
UNION ALL
SELECT 'sales_detail', (row_number() OVER (ORDER BY s.sold_at DESC NULLS FIRST, s.id))::INT AS position,
       s.id, p.name, p.category, s.sold_at, s.total
FROM shop_sales s JOIN products p ON p.id = s.product_id
QUALIFY position <= 5
