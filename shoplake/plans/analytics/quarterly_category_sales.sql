SELECT p.category, year(s.sold_at)::INT AS year, quarter(s.sold_at)::INT AS quarter, count(*) AS n_sales,
       sum(s.quantity)::BIGINT AS units_sold, sum(s.total)::DECIMAL(20, 2) AS revenue,
       sum(s.total)::DOUBLE / count(s.total) AS avg_ticket, count(DISTINCT s.customer_email) AS n_customers
FROM shop_sales s JOIN products p ON p.id = s.product_id
GROUP BY ALL
