SELECT p.category, count(*) AS n_sales, sum(s.quantity)::BIGINT AS units_sold, sum(s.total)::DECIMAL(20, 2) AS revenue,
       sum(s.total)::DOUBLE / count(s.total) AS avg_ticket, count(DISTINCT s.customer_email) AS n_customers,
       (row_number() OVER (ORDER BY sum(s.total) DESC NULLS FIRST, p.category NULLS LAST))::INT AS position
FROM shop_sales s JOIN products p ON p.id = s.product_id
GROUP BY p.category
