SELECT p.name AS product_name, count(*) AS n_sales, sum(s.total)::DECIMAL(20, 2) AS revenue,
       max(s.sold_at) AS last_sold_at
FROM shop_sales s JOIN products p ON p.id = s.product_id
WHERE p.category = 'Electrónicos' AND s.sold_at >= TIMESTAMP '2024-01-01' AND s.total >= 100
  AND (s.customer_name IS NULL OR s.customer_name <> 'Mayorista D''Urvelo')
GROUP BY p.name
