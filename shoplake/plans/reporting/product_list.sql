SELECT id, name, category, price, stock, created_at,
       row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position
FROM products
