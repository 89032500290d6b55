SELECT min(id) AS first_id, max(id) AS last_id, product_id, sold_at, customer_email, count(*) AS n_copies,
       (total * (count(*) - 1))::DECIMAL(20, 2) AS excess_revenue
FROM shop_sales
GROUP BY product_id, quantity, unit_price, total, sold_at, customer_name, customer_email
HAVING count(*) > 1
