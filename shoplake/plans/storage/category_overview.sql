SELECT p.category, count(DISTINCT p.id) AS n_products, count(*) - count(s.id) AS n_unsold,
       coalesce(sum(s.quantity), 0)::BIGINT AS units_sold, count(s.id) AS n_sales,
       sum(s.unit_price::DECIMAL(21, 2) * s.quantity)::DECIMAL(31, 2) AS subtotal,
       sum(s.total)::DECIMAL(20, 2) AS revenue, count(DISTINCT s.customer_email) AS n_customers
FROM products p LEFT JOIN shop_sales s ON s.product_id = p.id
GROUP BY p.category
