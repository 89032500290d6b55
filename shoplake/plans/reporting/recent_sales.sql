SELECT * FROM shop_sales WHERE sold_at >= TIMESTAMP '2024-06-15'
