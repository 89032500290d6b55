SELECT s.id AS sale_id, s.sold_at, s.customer_name, s.customer_email, p.name AS product_name, p.category, s.quantity,
       s.unit_price, s.total, (s.unit_price::DECIMAL(21, 2) * s.quantity)::DECIMAL(21, 2) AS computed_subtotal,
       row_number() OVER (ORDER BY s.sold_at DESC NULLS FIRST, s.id) AS position
FROM shop_sales s JOIN products p ON p.id = s.product_id
